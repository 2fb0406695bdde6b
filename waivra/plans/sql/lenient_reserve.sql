-- Lenient waiver reserve of the 2024-12-31 month end, one row per kept model point.
-- An independent statement of the valuation: the annuity is built from one row
-- per policy-year (unnest of range(n)) with a windowed product for survival.
WITH cfg AS (
    SELECT * FROM assumptions WHERE valuation_month = DATE '2024-12-31'
),
pol AS (
    SELECT * FROM policies
    WHERE extract_month = DATE '2024-12-31' AND Status_Policy = 'B'
),
wd AS (
    SELECT policy_number,
        CASE WHEN regexp_full_match(Waived_Start_Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?')
             THEN try_strptime(substr(Waived_Start_Date, 1, 10), '%Y-%m-%d')::DATE END AS s,
        CASE WHEN regexp_full_match(Waived_End_Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?')
             THEN try_strptime(substr(Waived_End_Date, 1, 10), '%Y-%m-%d')::DATE END AS e
    FROM waiver_dates WHERE extract_month = DATE '2024-12-31'
),
pm AS (
    SELECT policy_number, Plan_Code, Prod_Name, Company
    FROM product_mapping WHERE extract_month = DATE '2024-12-31'
),
bp AS (
    SELECT policy_number,
        CASE WHEN regexp_full_match(regexp_replace(ANN_REG_PREM_CCY, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
             THEN TRY_CAST(regexp_replace(ANN_REG_PREM_CCY, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS basic
    FROM basic_premiums WHERE extract_month = DATE '2024-12-31'
),
rd AS (
    SELECT r.policy_number, sum(CASE WHEN isnan(r.BASIC_PREM_EXTRACT) THEN NULL ELSE r.BASIC_PREM_EXTRACT END) AS rider
    FROM rider_premiums r, cfg
    WHERE r.extract_month = DATE '2024-12-31' AND list_contains(cfg.waiver_rider_plan_codes, r.Code)
    GROUP BY r.policy_number
),
mort AS (
    SELECT CAST(Age AS INTEGER) AS age,
        arg_min(MNSQ_x, sheet_row) AS qm, arg_min(FNSQ_x, sheet_row) AS qf
    FROM mortality WHERE extract_month = DATE '2024-12-31'
    GROUP BY 1
),
pts AS (
    SELECT row_number() OVER () AS rid, pol.policy_number, pol.Payment_Mode, pol.Sex, pol.Currency,
        pol.Insured_Age_at_entry + (cfg.valuation_date - wd.s) / 365.25 AS x,
        (wd.e - cfg.valuation_date) / 365.25 AS raw_term,
        coalesce(bp.basic, 0) AS basic, coalesce(rd.rider, 0) AS rider,
        coalesce(pm.Company, 'UNMAPPED') AS Company, coalesce(pm.Prod_Name, 'UNMAPPED') AS Prod_Name,
        coalesce(pm.Plan_Code, 'UNMAPPED') AS Plan_Code,
        cfg.interest_rate AS rates, cfg.usd_to_idr_rate AS fx_usd
    FROM pol CROSS JOIN cfg
    LEFT JOIN wd USING (policy_number) LEFT JOIN pm USING (policy_number)
    LEFT JOIN bp USING (policy_number) LEFT JOIN rd USING (policy_number)
),
kept AS (
    SELECT *,
        greatest(1, round_even(raw_term, 0))::INTEGER AS n,
        CASE Payment_Mode WHEN 'A' THEN 1 WHEN 'S' THEN 2 WHEN 'Q' THEN 4 WHEN 'M' THEN 12 ELSE 1 END AS f,
        coalesce(list_last(list_transform(list_filter(rates, lambda r: r.currency = Currency), lambda r: r.rate)), 0.05) AS i,
        CASE WHEN upper(replace(trim(Currency, E' \t\n\r'), ' ', '')) IN ('USD', 'US$', 'US', 'U', 'DOLLAR') THEN 'USD'
             WHEN upper(replace(trim(Currency, E' \t\n\r'), ' ', '')) IN ('IDR', 'RP', 'RUPIAH', 'R') THEN 'IDR'
             ELSE upper(replace(trim(Currency, E' \t\n\r'), ' ', '')) END AS ccy
    FROM pts WHERE raw_term >= 0
),
years AS (
    SELECT k.rid, y.k,
        coalesce(CASE WHEN k.Sex = 'M' THEN m.qm ELSE m.qf END, 0.01) AS q, k.i
    FROM kept k, LATERAL (SELECT unnest(range(k.n)) AS k) y
    LEFT JOIN mort m ON m.age = CAST(round_even(k.x + y.k, 0) AS INTEGER)
),
surv AS (
    SELECT rid, k, i,
        coalesce(product(1 - q) OVER (PARTITION BY rid ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1.0) AS p
    FROM years
),
af AS (
    SELECT rid, sum(p / power(1 + i, k)) AS annuity_factor FROM surv GROUP BY rid
)
SELECT kept.policy_number, 'BASE' AS scenario_name, kept.ccy AS Currency, Company, Prod_Name, Plan_Code,
    x AS current_age_at_val, n AS remaining_waiver_years, af.annuity_factor,
    CASE WHEN ccy = 'USD' THEN fx_usd ELSE 1.0 END AS fx_rate_used,
    (basic * f + rider * f) AS annual_premium_waived_ccy,
    (basic * f + rider * f) * CASE WHEN ccy = 'USD' THEN fx_usd ELSE 1.0 END AS annual_premium_waived_idr,
    af.annuity_factor * (basic * f + rider * f) AS reserve_amount_ccy,
    af.annuity_factor * (basic * f + rider * f) * CASE WHEN ccy = 'USD' THEN fx_usd ELSE 1.0 END AS reserve_amount_idr
FROM kept JOIN af USING (rid)
