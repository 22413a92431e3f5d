-- The receivables that the run of a month before could see.
SELECT * FROM receivables_daily WHERE business_date <= DATE '2026-04-15'
