-- How orders and risk are stored changes no row of their join.
-- uses: attach_account_risk
SELECT * FROM attach_account_risk
