-- The USD volume of all trades on the 30 latest days.
SELECT * FROM {{sum_by_day}} ORDER BY day DESC LIMIT 30
