-- The five cumulative bridge valuations between the 2024-11-30 and 2024-12-31
-- month ends, lenient mode, one row per kept model point and scenario.
-- An independent statement of the valuation: scenarios are unioned rows, and
-- the annuity is built from one row per policy-year with a windowed product.
WITH l AS (
    SELECT * FROM assumptions WHERE valuation_month = DATE '2024-11-30'
),
t AS (
    SELECT * FROM assumptions WHERE valuation_month = DATE '2024-12-31'
),
scen AS (
    SELECT 'reserve_last_month' AS scenario_name, l.valuation_month AS data_month, l.valuation_date AS v,
           l.interest_rate AS rates, l.usd_to_idr_rate AS fx_usd FROM l
    UNION ALL
    SELECT 'reserve_after_interest_rate', l.valuation_month, l.valuation_date, t.interest_rate, l.usd_to_idr_rate FROM l, t
    UNION ALL
    SELECT 'reserve_after_fx_rate', l.valuation_month, l.valuation_date, t.interest_rate, t.usd_to_idr_rate FROM l, t
    UNION ALL
    SELECT 'reserve_after_aging', l.valuation_month, t.valuation_date, t.interest_rate, t.usd_to_idr_rate FROM l, t
    UNION ALL
    SELECT 'reserve_this_month', t.valuation_month, t.valuation_date, t.interest_rate, t.usd_to_idr_rate FROM t
),
months AS (
    SELECT valuation_month AS m, waiver_rider_plan_codes AS codes FROM assumptions
    WHERE valuation_month IN (DATE '2024-11-30', DATE '2024-12-31')
),
pol AS (
    SELECT p.* FROM policies p JOIN months ON p.extract_month = months.m WHERE p.Status_Policy = 'B'
),
wd AS (
    SELECT policy_number, extract_month,
        CASE WHEN regexp_full_match(Waived_Start_Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?')
             THEN try_strptime(substr(Waived_Start_Date, 1, 10), '%Y-%m-%d')::DATE END AS s,
        CASE WHEN regexp_full_match(Waived_End_Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?')
             THEN try_strptime(substr(Waived_End_Date, 1, 10), '%Y-%m-%d')::DATE END AS e
    FROM waiver_dates
),
bp AS (
    SELECT policy_number, extract_month,
        CASE WHEN regexp_full_match(regexp_replace(ANN_REG_PREM_CCY, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
             THEN TRY_CAST(regexp_replace(ANN_REG_PREM_CCY, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS basic
    FROM basic_premiums
),
rd AS (
    SELECT r.policy_number, r.extract_month,
        sum(CASE WHEN isnan(r.BASIC_PREM_EXTRACT) THEN NULL ELSE r.BASIC_PREM_EXTRACT END) AS rider
    FROM rider_premiums r JOIN months ON r.extract_month = months.m
    WHERE list_contains(months.codes, r.Code)
    GROUP BY 1, 2
),
mort AS (
    SELECT extract_month, CAST(Age AS INTEGER) AS age,
        arg_min(MNSQ_x, sheet_row) AS qm, arg_min(FNSQ_x, sheet_row) AS qf
    FROM mortality GROUP BY 1, 2
),
pts AS (
    SELECT pol.extract_month AS data_month, pol.policy_number, pol.Payment_Mode, pol.Sex, pol.Currency,
        pol.Insured_Age_at_entry AS age0, wd.s, wd.e,
        coalesce(bp.basic, 0) AS basic, coalesce(rd.rider, 0) AS rider,
        coalesce(pm.Company, 'UNMAPPED') AS Company, coalesce(pm.Prod_Name, 'UNMAPPED') AS Prod_Name,
        coalesce(pm.Plan_Code, 'UNMAPPED') AS Plan_Code
    FROM pol
    LEFT JOIN wd ON wd.policy_number = pol.policy_number AND wd.extract_month = pol.extract_month
    LEFT JOIN product_mapping pm ON pm.policy_number = pol.policy_number AND pm.extract_month = pol.extract_month
    LEFT JOIN bp ON bp.policy_number = pol.policy_number AND bp.extract_month = pol.extract_month
    LEFT JOIN rd ON rd.policy_number = pol.policy_number AND rd.extract_month = pol.extract_month
),
kept AS (
    SELECT row_number() OVER () AS rid, scen.scenario_name, pts.*,
        pts.age0 + (scen.v - pts.s) / 365.25 AS x,
        greatest(1, round_even((pts.e - scen.v) / 365.25, 0))::INTEGER AS n,
        CASE Payment_Mode WHEN 'A' THEN 1 WHEN 'S' THEN 2 WHEN 'Q' THEN 4 WHEN 'M' THEN 12 ELSE 1 END AS f,
        coalesce(list_last(list_transform(list_filter(scen.rates, lambda r: r.currency = pts.Currency), lambda r: r.rate)), 0.05) AS i,
        CASE WHEN upper(replace(trim(Currency, E' \t\n\r'), ' ', '')) IN ('USD', 'US$', 'US', 'U', 'DOLLAR') THEN 'USD'
             WHEN upper(replace(trim(Currency, E' \t\n\r'), ' ', '')) IN ('IDR', 'RP', 'RUPIAH', 'R') THEN 'IDR'
             ELSE upper(replace(trim(Currency, E' \t\n\r'), ' ', '')) END AS ccy,
        scen.fx_usd
    FROM pts JOIN scen ON pts.data_month = scen.data_month
    WHERE (pts.e - scen.v) >= 0
),
years AS (
    SELECT k.rid, y.k, k.i,
        coalesce(CASE WHEN k.Sex = 'M' THEN m.qm ELSE m.qf END, 0.01) AS q
    FROM kept k, LATERAL (SELECT unnest(range(k.n)) AS k) y
    LEFT JOIN mort m ON m.extract_month = k.data_month AND m.age = CAST(round_even(k.x + y.k, 0) AS INTEGER)
),
surv AS (
    SELECT rid, k, i,
        coalesce(product(1 - q) OVER (PARTITION BY rid ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1.0) AS p
    FROM years
),
af AS (
    SELECT rid, sum(p / power(1 + i, k)) AS annuity_factor FROM surv GROUP BY rid
)
SELECT scenario_name, policy_number, ccy AS Currency, Company, Prod_Name, Plan_Code,
    n AS remaining_waiver_years, af.annuity_factor,
    (basic * f + rider * f) * CASE WHEN ccy = 'USD' THEN fx_usd ELSE 1.0 END AS annual_premium_waived_idr,
    af.annuity_factor * (basic * f + rider * f) * CASE WHEN ccy = 'USD' THEN fx_usd ELSE 1.0 END AS reserve_amount_idr,
    (basic * f + rider * f) AS annual_premium_waived_ccy
FROM kept JOIN af USING (rid)
