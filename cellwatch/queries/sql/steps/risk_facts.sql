-- Every order row with each risk row of its account.
-- uses: facts
SELECT
    facts.*,
    account_risk.idnt_comp_fact IS NOT NULL AS matched,
    CASE WHEN isfinite(mtt_rk_12) THEN mtt_rk_12 END AS risk
FROM facts LEFT JOIN account_risk ON facts.idnt_comp_fact = account_risk.idnt_comp_fact
