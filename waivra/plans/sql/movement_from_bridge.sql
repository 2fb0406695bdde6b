-- Per-policy analysis of movement from the rows of the five bridge valuations
-- (a relation named bridge): aligned reserves, status, impacts and the cleaned
-- dimensions of the first scenario holding the policy, closing month first.
WITH aligned AS (
    SELECT policy_number,
        coalesce(sum(reserve_amount_idr) FILTER (WHERE scenario_name = 'reserve_last_month'), 0.0) AS r0,
        coalesce(sum(reserve_amount_idr) FILTER (WHERE scenario_name = 'reserve_after_interest_rate'), 0.0) AS r1,
        coalesce(sum(reserve_amount_idr) FILTER (WHERE scenario_name = 'reserve_after_fx_rate'), 0.0) AS r2,
        coalesce(sum(reserve_amount_idr) FILTER (WHERE scenario_name = 'reserve_after_aging'), 0.0) AS r3,
        coalesce(sum(reserve_amount_idr) FILTER (WHERE scenario_name = 'reserve_this_month'), 0.0) AS r4,
        bool_or(scenario_name = 'reserve_last_month') AS in0,
        bool_or(scenario_name = 'reserve_this_month') AS in4,
        arg_min(struct_pack(Company := Company, Prod_Name := Prod_Name, Plan_Code := Plan_Code),
                CASE scenario_name WHEN 'reserve_this_month' THEN 0 WHEN 'reserve_after_aging' THEN 1
                     WHEN 'reserve_after_fx_rate' THEN 2 WHEN 'reserve_after_interest_rate' THEN 3 ELSE 4 END) AS d
    FROM bridge GROUP BY policy_number
),
classified AS (
    SELECT *,
        CASE WHEN in0 AND in4 THEN 'Continuing Policies' WHEN in4 THEN 'New Policies'
             WHEN in0 THEN 'Terminated Policies' ELSE 'Bridge Only' END AS status
    FROM aligned
)
SELECT policy_number,
    coalesce(nullif(trim(d.Company, E' \t\n\r'), ''), 'UNMAPPED') AS Company,
    coalesce(nullif(trim(d.Prod_Name, E' \t\n\r'), ''), 'UNMAPPED') AS Prod_Name,
    coalesce(nullif(trim(d.Plan_Code, E' \t\n\r'), ''), 'UNMAPPED') AS Plan_Code,
    status,
    r0 AS reserve_last_month,
    r1 - r0 AS interest_rate_impact, r2 - r1 AS fx_rate_impact, r3 - r2 AS aging_impact,
    CASE WHEN status = 'New Policies' THEN r4 ELSE 0.0 END AS natural_impact_new,
    CASE WHEN status = 'Terminated Policies' THEN 0.0 - r3 ELSE 0.0 END AS natural_impact_terminated,
    CASE WHEN status = 'Continuing Policies' THEN r4 - r3 ELSE 0.0 END AS natural_impact_continuing,
    (CASE WHEN status = 'New Policies' THEN r4 ELSE 0.0 END)
      + (CASE WHEN status = 'Terminated Policies' THEN 0.0 - r3 ELSE 0.0 END)
      + (CASE WHEN status = 'Continuing Policies' THEN r4 - r3 ELSE 0.0 END) AS natural_impact_total,
    r4 - r0 AS total_impact, r4 AS reserve_this_month,
    r1 AS reserve_after_interest_rate, r2 AS reserve_after_fx_rate, r3 AS reserve_after_aging
FROM classified
