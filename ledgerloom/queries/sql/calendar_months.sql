SELECT monthname(make_date(2000, n, 1)) AS month, n::INT AS month_no
FROM range(1, 13) AS numbers(n)
