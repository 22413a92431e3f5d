-- The activity that the run of a month before could see.
SELECT * FROM account_activity WHERE loaded_on <= DATE '2026-04-15'
