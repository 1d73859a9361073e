-- DuckDB has no XML parser. These patterns read what the accounting system writes and the damage
-- that its files suffer (cut-off text, a bare ampersand), but not XML in general.
WITH texts AS (
    SELECT *, regexp_replace(
               xml_text, '(?s)\x{FEFF}|<\?.*?\?>|<!--.*?-->|<HEADER>.*?</HEADER>', '', 'g') AS body,
           regexp_extract(body, '^\s*<(\w+)>', 1) AS root,
           regexp_matches(body, '</' || root || '>\s*\z')
               AND NOT contains(regexp_replace(body, '&#?\w+;', '', 'g'), '&') AS well_formed
    FROM statement_exports
)
SELECT statement_id, entity_id, account_code, start_year, xml_text IS NULL AS missing,
       if(well_formed, regexp_extract_all(body, '<DSPPERIOD(?:/>|>([^<]*))', 1), NULL) AS labels,
       if(well_formed, regexp_extract_all(body, '(?s)<DSPACCINFO(?:/>|>.*?</DSPACCINFO>)'), NULL)
           AS blocks
FROM texts
