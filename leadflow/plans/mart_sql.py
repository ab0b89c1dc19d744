"""Reference SQL (DuckDB) of the jobs over current leads, to compare their results with."""

CURRENT_LEADS = """
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY client_id, lead_id
        ORDER BY version DESC, etl_loaded_at DESC, client_slug DESC NULLS LAST, name DESC NULLS LAST,
            status_id DESC NULLS LAST, pipeline_id DESC NULLS LAST, loss_reason_id DESC NULLS LAST, price DESC NULLS LAST,
            account_id DESC NULLS LAST, created_by DESC NULLS LAST, updated_by DESC NULLS LAST, manager_id DESC NULLS LAST,
            created_at DESC NULLS LAST, updated_at DESC NULLS LAST, closed_at DESC NULLS LAST, created_dt DESC NULLS LAST,
            updated_dt DESC NULLS LAST, closed_dt DESC NULLS LAST, score DESC NULLS LAST, is_deleted DESC,
            utm_source DESC NULLS LAST, utm_medium DESC NULLS LAST, utm_campaign DESC NULLS LAST,
            utm_content DESC NULLS LAST, utm_term DESC NULLS LAST, source DESC NULLS LAST, phone DESC NULLS LAST,
            email DESC NULLS LAST, channel DESC NULLS LAST) AS place
    FROM lead_facts
), zones AS (
    SELECT id AS client_id, coalesce(timezone, 'Asia/Yekaterinburg') AS zone FROM tenants
), leads AS (
    SELECT r.* EXCLUDE (source, place),
        nullif(lower(regexp_replace(source, '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g')), '') AS source,
        CASE status_id WHEN coalesce(won_status_id, 142) THEN 'won' WHEN coalesce(lost_status_id, 143) THEN 'lost' ELSE 'open' END AS outcome,
        CASE WHEN price > 0 THEN price END AS budget,
        CAST(timezone(coalesce(zone, 'Asia/Yekaterinburg'), created_at::TIMESTAMPTZ) AS DATE) AS created_date,
        CAST(timezone(coalesce(zone, 'Asia/Yekaterinburg'), closed_at::TIMESTAMPTZ) AS DATE) AS closed_date
    FROM ranked r LEFT JOIN zones USING (client_id)
    LEFT JOIN (SELECT DISTINCT client_id, won_status_id, lost_status_id FROM tenant_settings) USING (client_id)
    WHERE place = 1
)
"""

LEAD_MART_SQL = CURRENT_LEADS + """
, responses AS (
    SELECT t.id AS client_id, p.snapshot_id, p.landed_at, x.id AS pipeline_id, x.name AS pipeline_name,
        s.id AS status_id, s.name AS status_name
    FROM pipeline_payloads p JOIN tenants t ON trim(t.client_slug) = p.client_slug,
        unnest(p.pipelines) AS a(x), unnest(x._embedded.statuses) AS b(s)
), statuses AS (
    SELECT client_id, pipeline_id, status_id, min(pipeline_name) AS pipeline_name, min(status_name) AS status_name
    FROM responses r
    WHERE snapshot_id = (SELECT max_by(snapshot_id, (landed_at, snapshot_id)) FROM responses WHERE client_id = r.client_id)
    GROUP BY ALL
), reason_rows AS (
    SELECT t.id AS client_id, p.snapshot_id, p.landed_at, r.id AS loss_reason_id, r.name AS reason_name
    FROM reason_payloads p JOIN tenants t ON trim(t.client_slug) = p.client_slug, unnest(p.loss_reasons) AS a(r)
), reasons AS (
    SELECT client_id, loss_reason_id, min(reason_name) AS reason_name
    FROM reason_rows r
    WHERE snapshot_id = (SELECT max_by(snapshot_id, (landed_at, snapshot_id)) FROM reason_rows WHERE client_id = r.client_id)
    GROUP BY ALL
)
SELECT client_id, lead_id, pipeline_id, pipeline_name, status_id, status_name, outcome,
    CASE WHEN outcome <> 'lost' THEN NULL WHEN coalesce(loss_reason_id, 0) = 0 THEN 'Причины отказов не заполнены'
        ELSE coalesce(reason_name, 'Причина не найдена в справочнике') END AS reason,
    budget, source, channel, utm_source, utm_medium, utm_campaign, manager_id, created_date, closed_date, is_deleted
FROM leads LEFT JOIN statuses USING (client_id, pipeline_id, status_id) LEFT JOIN reasons USING (client_id, loss_reason_id)
"""

SOURCE_PERFORMANCE_SQL = CURRENT_LEADS + """
SELECT client_id, CAST(date_trunc('month', created_date) AS DATE) AS month, source, count(*) AS leads,
    count(*) FILTER (outcome = 'won') AS won, count(*) FILTER (outcome = 'lost') AS lost,
    CAST(coalesce(sum(budget) FILTER (outcome = 'won'), 0) AS BIGINT) AS revenue,
    count(*) FILTER (outcome = 'won') / count(*) AS win_rate
FROM leads GROUP BY ALL
"""

MORNING_CHECK_SQL = CURRENT_LEADS + """
, pipelines AS (
    SELECT DISTINCT client_id, pipeline_id,
        CAST(timezone(coalesce(zone, 'Asia/Yekaterinburg'), (SELECT max(created_at) FROM lead_facts)::TIMESTAMPTZ) AS DATE) - 1 AS report_date
    FROM report_pipelines LEFT JOIN zones USING (client_id)
)
SELECT client_id, pipeline_id, report_date,
    count(*) FILTER (source IS NOT NULL AND created_date = report_date) AS inbound,
    count(*) FILTER (outcome = 'won' AND closed_date = report_date) AS won_cnt,
    CAST(coalesce(sum(budget) FILTER (outcome = 'won' AND closed_date = report_date), 0) AS BIGINT) AS won_sum,
    count(*) FILTER (outcome = 'lost' AND closed_date = report_date) AS lost_cnt,
    CAST(coalesce(sum(budget) FILTER (outcome = 'lost' AND closed_date = report_date), 0) AS BIGINT) AS lost_sum,
    count(*) FILTER (source IS NOT NULL AND created_date BETWEEN report_date - 28 AND report_date - 1) / 28 AS usual_inbound,
    coalesce(sum(budget) FILTER (outcome = 'won' AND closed_date BETWEEN report_date - 28 AND report_date - 1), 0) / 28 AS usual_won_sum,
    inbound = 0 AND usual_inbound >= 1 AS silent
FROM pipelines LEFT JOIN leads USING (client_id, pipeline_id) GROUP BY client_id, pipeline_id, report_date
"""

REVENUE_FORECAST_SQL = CURRENT_LEADS + """
, passed AS (
    SELECT client_id, f.pipeline_id, f.status_id, count(*) FILTER (outcome = 'won') AS passed_won, count(*) FILTER (outcome = 'lost') AS passed_lost
    FROM (SELECT DISTINCT client_id, lead_id, pipeline_id, status_id FROM lead_facts) f JOIN leads USING (client_id, lead_id)
    GROUP BY ALL
), open_now AS (
    SELECT client_id, pipeline_id, status_id, count(*) AS open_leads, CAST(coalesce(sum(budget), 0) AS BIGINT) AS open_budget
    FROM leads WHERE outcome = 'open' GROUP BY ALL
)
SELECT o.*, passed_won, passed_lost, passed_won / nullif(passed_won + passed_lost, 0) AS win_rate, open_budget * win_rate AS expected_revenue
FROM open_now o JOIN passed p ON o.client_id = p.client_id AND o.pipeline_id IS NOT DISTINCT FROM p.pipeline_id
    AND o.status_id IS NOT DISTINCT FROM p.status_id
"""

STUCK_DEALS_SQL = CURRENT_LEADS + """
, versions AS (
    SELECT client_id, lead_id, version, pipeline_id, status_id FROM lead_facts
    QUALIFY row_number() OVER (PARTITION BY client_id, lead_id, version ORDER BY etl_loaded_at DESC, client_slug DESC NULLS LAST,
        name DESC NULLS LAST, status_id DESC NULLS LAST, pipeline_id DESC NULLS LAST) = 1
), starts AS (
    SELECT * FROM versions
    WINDOW lead_versions AS (PARTITION BY client_id, lead_id ORDER BY version)
    QUALIFY row_number() OVER lead_versions = 1 OR lag(pipeline_id) OVER lead_versions IS DISTINCT FROM pipeline_id
        OR lag(status_id) OVER lead_versions IS DISTINCT FROM status_id
), stays AS (
    SELECT *, lead(version) OVER (PARTITION BY client_id, lead_id ORDER BY version) AS until FROM starts
), open_deals AS (
    SELECT s.*, epoch_us((SELECT max(version) FROM lead_facts)) - epoch_us(s.version) AS length
    FROM stays s JOIN leads USING (client_id, lead_id) WHERE until IS NULL AND outcome = 'open'
)
SELECT o.client_id, o.lead_id, o.pipeline_id, o.status_id, o.version AS since, length / 86400000000 AS days,
    count(s.lead_id) AS past_stays, count(*) FILTER (epoch_us(s.until) - epoch_us(s.version) < length) / nullif(count(s.lead_id), 0) AS longer_than
FROM open_deals o LEFT JOIN stays s ON s.until IS NOT NULL AND s.client_id = o.client_id
    AND s.pipeline_id IS NOT DISTINCT FROM o.pipeline_id AND s.status_id IS NOT DISTINCT FROM o.status_id
GROUP BY ALL
"""

REPORT_GAPS_SQL = CURRENT_LEADS + """
, responses AS (
    SELECT t.id AS client_id, p.* FROM reason_payloads p JOIN tenants t ON trim(t.client_slug) = p.client_slug
    QUALIFY row_number() OVER (PARTITION BY t.id ORDER BY landed_at DESC, snapshot_id DESC) = 1
), reasons AS (
    SELECT DISTINCT client_id, r.id AS loss_reason_id FROM responses, unnest(loss_reasons) AS a(r)
), checked AS (
    SELECT l.*, r.source AS raw_source, (l.client_id, l.pipeline_id) IN (SELECT (client_id, pipeline_id) FROM report_pipelines) AS reported
    FROM leads l JOIN ranked r ON r.place = 1 AND r.client_id = l.client_id AND r.lead_id = l.lead_id
), gaps AS (
    SELECT *, 'pipeline' AS gap FROM checked WHERE reported IS NOT TRUE
    UNION ALL SELECT *, 'deleted' FROM checked WHERE reported AND is_deleted = 1
    UNION ALL SELECT *, 'created' FROM checked WHERE reported AND created_date IS NULL
    UNION ALL SELECT *, 'source' FROM checked WHERE reported AND (raw_source IS NULL OR raw_source = '')
    UNION ALL SELECT *, 'closed' FROM checked WHERE reported AND outcome <> 'open' AND closed_date IS NULL
    UNION ALL SELECT *, 'budget' FROM checked WHERE reported AND outcome <> 'open' AND budget IS NULL
    UNION ALL SELECT *, 'reason' FROM checked WHERE reported AND outcome = 'lost' AND coalesce(loss_reason_id, 0) = 0
    UNION ALL SELECT *, 'unknown reason' FROM checked c WHERE reported AND outcome = 'lost' AND loss_reason_id <> 0
        AND NOT EXISTS (SELECT 1 FROM reasons r WHERE r.client_id = c.client_id AND r.loss_reason_id = c.loss_reason_id)
)
SELECT client_id, lead_id, gap, pipeline_id, manager_id, created_date, closed_date FROM gaps
"""
