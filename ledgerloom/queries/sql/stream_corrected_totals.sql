SELECT entity_id, year, month, count(*) AS line_count,
       count(*) FILTER (change_kind <> 'kept') AS fed_lines,
       coalesce(sum(debit), 0) AS total_debit, coalesce(sum(credit), 0) AS total_credit
FROM $merge_journal_corrections
GROUP BY ALL
