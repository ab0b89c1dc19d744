"""DuckDB SQL stating what some jobs return, over the tables registered as views.

Each constant is named for what it computes and states what one job returns in
plain SQL; the tests run it on small tables and compare with the Spark job.
"""

# Every integration's account domain as a base URL with a scheme.
NORMALIZED_DOMAINS_SQL = r"""
WITH s AS (
  SELECT id, client_id, regexp_replace(trim(coalesce(account_domain, '')), '/+$', '') AS s
  FROM crm_integrations
)
SELECT id, client_id,
       CASE WHEN s = '' THEN ''
            WHEN lower(s) LIKE 'https://%' OR lower(s) LIKE 'http://%' THEN s
            ELSE 'https://' || s END AS domain
FROM s
"""

# Per landing folder: pages, records, distinct (id, updated_at) versions, repeats and leads.
DUPLICATE_LANDINGS_SQL = r"""
WITH p AS (SELECT client_slug, count(*) AS pages FROM lead_pages GROUP BY 1),
r AS (
  SELECT client_slug, l.id AS id, l.updated_at AS updated_at
  FROM (SELECT client_slug, unnest(leads) AS l FROM lead_pages)
),
a AS (
  SELECT client_slug, count(*) AS records,
         count(DISTINCT (coalesce(id::varchar, '~'), coalesce(updated_at::varchar, '~'))) AS versions,
         count(DISTINCT id) AS leads
  FROM r GROUP BY 1
)
SELECT p.client_slug, p.pages::BIGINT AS pages, coalesce(records, 0)::BIGINT AS records,
       coalesce(versions, 0)::BIGINT AS versions, (coalesce(records, 0) - coalesce(versions, 0))::BIGINT AS repeated,
       CASE WHEN coalesce(records, 0) > 0 THEN (records - versions)::DOUBLE / records ELSE 0.0 END AS repeated_share,
       coalesce(leads, 0)::BIGINT AS leads
FROM p LEFT JOIN a USING (client_slug)
"""

_TIE_BREAK = [
    "pipeline_id", "status_id", "price", "loss_reason_id", "created_at", "closed_at", "source", "utm_source",
    "utm_medium", "utm_campaign", "client_slug", "name", "account_id", "created_by", "updated_by", "manager_id",
    "updated_at", "created_dt", "updated_dt", "closed_dt", "score", "is_deleted", "utm_content", "utm_term",
    "phone", "email", "channel", "phone_from_name", "name_clean",
]

# Current version of every lead: greatest version, then latest load, then the rest of the row.
CURRENT_LEADS_SQL = r"""
SELECT * FROM lead_facts
QUALIFY row_number() OVER (
  PARTITION BY client_id, lead_id
  ORDER BY version DESC NULLS LAST, etl_loaded_at DESC NULLS LAST, """ + ", ".join(
    f"{c} DESC NULLS LAST" for c in _TIE_BREAK
) + r"""
) = 1
"""

# Creation and closing dates of current leads in each tenant's zone.
LOCAL_DAYS_SQL = r"""
WITH cur AS (""" + CURRENT_LEADS_SQL + r""")
SELECT cur.client_id, cur.lead_id,
       CAST(cur.created_at AT TIME ZONE coalesce(t.timezone, 'Asia/Yekaterinburg') AS DATE) AS created_date,
       CAST(cur.closed_at AT TIME ZONE coalesce(t.timezone, 'Asia/Yekaterinburg') AS DATE) AS closed_date
FROM cur LEFT JOIN tenants t ON t.id = cur.client_id
"""

# Inbound leads per configured pipeline, local creation day and source, with rank.
INBOUND_BY_SOURCE_SQL = r"""
WITH cur AS (""" + CURRENT_LEADS_SQL + r"""),
pipes AS (SELECT DISTINCT client_id, pipeline_id FROM report_pipelines),
l AS (
  SELECT cur.client_id, cur.pipeline_id, cur.source,
         CAST(cur.created_at AT TIME ZONE coalesce(t.timezone, 'Asia/Yekaterinburg') AS DATE) AS report_date
  FROM cur JOIN pipes USING (client_id, pipeline_id) LEFT JOIN tenants t ON t.id = cur.client_id
  WHERE cur.source IS NOT NULL AND cur.source <> '' AND cur.created_at IS NOT NULL
),
g AS (SELECT client_id, pipeline_id, report_date, source, count(*)::BIGINT AS cnt FROM l GROUP BY ALL)
SELECT *, CAST(row_number() OVER (PARTITION BY client_id, pipeline_id, report_date ORDER BY cnt DESC, source) AS INTEGER) AS rank
FROM g
"""

# Won and lost counts and won revenue per configured pipeline and every day of the active range.
SALES_SQL = r"""
WITH cur AS (""" + CURRENT_LEADS_SQL + r"""),
pipes AS (SELECT DISTINCT client_id, pipeline_id FROM report_pipelines),
l AS (
  SELECT cur.*, s.won_status_id, s.lost_status_id,
         CAST(cur.created_at AT TIME ZONE coalesce(t.timezone, 'Asia/Yekaterinburg') AS DATE) AS created_date,
         CAST(cur.closed_at AT TIME ZONE coalesce(t.timezone, 'Asia/Yekaterinburg') AS DATE) AS closed_date
  FROM cur JOIN pipes USING (client_id, pipeline_id)
  LEFT JOIN tenants t ON t.id = cur.client_id
  LEFT JOIN tenant_settings s ON s.client_id = cur.client_id
),
bounds AS (SELECT least(min(created_date), min(closed_date)) AS lo, greatest(max(created_date), max(closed_date)) AS hi FROM l),
spine AS (
  SELECT client_id, pipeline_id, CAST(d AS DATE) AS report_date
  FROM pipes, bounds, generate_series(bounds.lo, bounds.hi, INTERVAL 1 DAY) AS g(d)
),
m AS (
  SELECT client_id, pipeline_id, closed_date AS report_date,
         count(*) FILTER (WHERE status_id = coalesce(won_status_id, 142)) AS won_cnt,
         sum(CASE WHEN status_id = coalesce(won_status_id, 142) AND price > 0 THEN price END) AS won_sum,
         count(*) FILTER (WHERE status_id = coalesce(lost_status_id, 143)) AS lost_cnt
  FROM l WHERE closed_date IS NOT NULL GROUP BY ALL
)
SELECT spine.client_id, spine.pipeline_id, spine.report_date,
       coalesce(won_cnt, 0)::BIGINT AS won_cnt, coalesce(won_sum, 0)::BIGINT AS won_sum, coalesce(lost_cnt, 0)::BIGINT AS lost_cnt
FROM spine LEFT JOIN m USING (client_id, pipeline_id, report_date)
"""

# Loss reason dictionary rows of every response, epoch times as UTC instants.
LOSS_REASON_ROWS_SQL = r"""
WITH t AS (SELECT trim(client_slug) AS slug, min(id) AS id FROM tenants GROUP BY 1),
r AS (SELECT snapshot_id, client_slug, unnest(loss_reasons) AS r FROM reason_payloads)
SELECT t.id AS client_id, r.client_slug, r.snapshot_id, (r.r).id AS loss_reason_id, (r.r).name AS loss_reason_name,
       CAST(to_timestamp((r.r).created_at) AT TIME ZONE 'UTC' AS TIMESTAMP) AS created_at,
       CAST(to_timestamp((r.r).updated_at) AT TIME ZONE 'UTC' AS TIMESTAMP) AS updated_at,
       (r.r).sort AS sort
FROM r LEFT JOIN t ON t.slug = r.client_slug
"""

BY_QUERY = {
    "duplicate_landings": DUPLICATE_LANDINGS_SQL,
    "report_inbound_by_source": INBOUND_BY_SOURCE_SQL,
    "report_sales": SALES_SQL,
    "extract_loss_reasons": LOSS_REASON_ROWS_SQL,
}

_REPORT_LEADS = r"""
WITH cur AS (""" + CURRENT_LEADS_SQL + r"""),
pipes AS (SELECT DISTINCT client_id, pipeline_id FROM report_pipelines),
l AS (
  SELECT cur.*, coalesce(s.won_status_id, 142) AS won_id, coalesce(s.lost_status_id, 143) AS lost_id,
         CAST(cur.created_at AT TIME ZONE coalesce(t.timezone, 'Asia/Yekaterinburg') AS DATE) AS created_date,
         CAST(cur.closed_at AT TIME ZONE coalesce(t.timezone, 'Asia/Yekaterinburg') AS DATE) AS closed_date
  FROM cur JOIN pipes USING (client_id, pipeline_id)
  LEFT JOIN tenants t ON t.id = cur.client_id
  LEFT JOIN tenant_settings s ON s.client_id = cur.client_id
)"""

# Lost budget and deals without budget per configured pipeline and every day of the active range.
LOST_REVENUE_SQL = _REPORT_LEADS + r""",
bounds AS (SELECT least(min(created_date), min(closed_date)) AS lo, greatest(max(created_date), max(closed_date)) AS hi FROM l),
spine AS (
  SELECT client_id, pipeline_id, CAST(d AS DATE) AS report_date
  FROM (SELECT DISTINCT client_id, pipeline_id FROM report_pipelines), bounds, generate_series(bounds.lo, bounds.hi, INTERVAL 1 DAY) AS g(d)
),
m AS (
  SELECT client_id, pipeline_id, closed_date AS report_date,
         sum(CASE WHEN price > 0 THEN price END) AS lost_sum,
         count(*) FILTER (WHERE price IS NULL OR price <= 0) AS unknown
  FROM l WHERE closed_date IS NOT NULL AND status_id = lost_id GROUP BY ALL
)
SELECT spine.client_id, spine.pipeline_id, spine.report_date,
       coalesce(lost_sum, 0)::BIGINT AS lost_sum, coalesce(unknown, 0)::BIGINT AS lost_budget_unknown_cnt
FROM spine LEFT JOIN m USING (client_id, pipeline_id, report_date)
"""

_LATEST_REASONS = r"""
reason_tenants AS (SELECT trim(client_slug) AS slug, min(id) AS id FROM tenants GROUP BY 1),
latest AS (
  SELECT rt.id AS client_id, p.loss_reasons
  FROM reason_payloads p JOIN reason_tenants rt ON rt.slug = p.client_slug
  QUALIFY row_number() OVER (PARTITION BY rt.id ORDER BY p.landed_at DESC, p.snapshot_id DESC) = 1
),
dict AS (
  SELECT DISTINCT client_id, (r.r).id AS loss_reason_id, (r.r).name AS reason_name
  FROM (SELECT client_id, unnest(loss_reasons) AS r FROM latest) r
  WHERE (r.r).id IS NOT NULL
)"""

# Lost deals per configured pipeline, closing day and reason name, with known budgets and rank.
LOSS_REASONS_SQL = _REPORT_LEADS + r""",""" + _LATEST_REASONS + r""",
lab AS (
  SELECT l.client_id, l.pipeline_id, l.closed_date AS report_date, l.price,
         CASE WHEN l.loss_reason_id IS NULL OR l.loss_reason_id = 0 THEN 'Причины отказов не заполнены'
              ELSE coalesce(d.reason_name, 'Причина не найдена в справочнике') END AS reason
  FROM l LEFT JOIN dict d ON d.client_id = l.client_id AND d.loss_reason_id = l.loss_reason_id
  WHERE l.status_id = l.lost_id AND l.closed_date IS NOT NULL
),
g AS (
  SELECT client_id, pipeline_id, report_date, reason, count(*)::BIGINT AS cnt,
         coalesce(sum(CASE WHEN price > 0 THEN price END), 0)::BIGINT AS sum_price
  FROM lab GROUP BY ALL
)
SELECT *, CAST(row_number() OVER (PARTITION BY client_id, pipeline_id, report_date
                                 ORDER BY cnt DESC, sum_price DESC, reason) AS INTEGER) AS rank
FROM g
"""

# Inbound leads per configured pipeline, creation day and (utm_source, utm_medium, utm_campaign).
INBOUND_BY_CAMPAIGN_SQL = _REPORT_LEADS + r"""
SELECT client_id, pipeline_id, created_date AS report_date, utm_source, utm_medium, utm_campaign, count(*)::BIGINT AS cnt
FROM l WHERE created_date IS NOT NULL GROUP BY ALL
"""

# Current lost leads with a filled reason id, labelled by the tenant's latest dictionary.
LOSS_REASON_LABELS_SQL = r"""
WITH cur AS (""" + CURRENT_LEADS_SQL + r"""),""" + _LATEST_REASONS + r"""
SELECT c.client_id, c.lead_id, c.loss_reason_id, coalesce(d.reason_name, 'Причина не найдена в справочнике') AS reason, c.price
FROM cur c LEFT JOIN tenant_settings s ON s.client_id = c.client_id
LEFT JOIN dict d ON d.client_id = c.client_id AND d.loss_reason_id = c.loss_reason_id
WHERE c.status_id = coalesce(s.lost_status_id, 143) AND c.loss_reason_id IS NOT NULL AND c.loss_reason_id <> 0
"""

# Each tenant's lead extraction mode and lower bound with the default 10-minute overlap.
INCREMENT_PLAN_SQL = r"""
WITH t AS (SELECT trim(client_slug) AS slug, min(id) AS id FROM tenants GROUP BY 1),
ids AS (SELECT DISTINCT t.id AS client_id FROM (SELECT DISTINCT client_slug FROM lead_pages) p JOIN t ON t.slug = p.client_slug),
wm AS (SELECT DISTINCT client_id, watermark_updated_at FROM sync_state WHERE entity = 'leads')
SELECT ids.client_id,
       CASE WHEN wm.watermark_updated_at IS NULL THEN 'full' ELSE 'incremental' END AS mode,
       CAST(wm.watermark_updated_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS watermark,
       CAST((wm.watermark_updated_at - INTERVAL 10 MINUTE) AT TIME ZONE 'UTC' AS TIMESTAMP) AS lower_bound
FROM ids LEFT JOIN wm USING (client_id)
"""

# Every tenant's lead sync health as of the latest landing, with the default 24-hour staleness.
SYNC_HEALTH_SQL = r"""
WITH as_of_time AS (SELECT max(landed_at) AS a FROM lead_pages),
st AS (SELECT DISTINCT * FROM sync_state WHERE entity = 'leads'),
j AS (
  SELECT t.id AS client_id, trim(t.client_slug) AS client_slug, t.is_enabled, st.watermark_updated_at AS w,
         st.last_success_at, st.last_error,
         CAST(floor((epoch_us(as_of_time.a) - epoch_us(st.watermark_updated_at)) / 60000000.0) AS BIGINT) AS lag
  FROM tenants t LEFT JOIN st ON st.client_id = t.id, as_of_time
)
SELECT client_id, client_slug, is_enabled, CAST(w AT TIME ZONE 'UTC' AS TIMESTAMP) AS watermark,
       CAST(last_success_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS last_success_at, lag AS lag_minutes,
       CASE WHEN last_error IS NOT NULL AND trim(last_error) <> '' THEN 'error'
            WHEN w IS NULL THEN 'never' WHEN lag > 1440 THEN 'stale' ELSE 'ok' END AS status
FROM j
"""

# Epoch-second times of every raw record as UTC text ('' when NULL or out of range).
EPOCH_TEXT_SQL = r"""
WITH r AS (SELECT page_id, unnest(range(1, len(leads) + 1)) AS position, unnest(leads) AS l FROM lead_pages)
SELECT page_id, CAST(position AS INTEGER) AS position,
       CASE WHEN (l).created_at BETWEEN -62135596800 AND 253402300799 THEN strftime(to_timestamp((l).created_at) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') ELSE '' END AS created_dt,
       CASE WHEN (l).updated_at BETWEEN -62135596800 AND 253402300799 THEN strftime(to_timestamp((l).updated_at) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') ELSE '' END AS updated_dt,
       CASE WHEN (l).closed_at BETWEEN -62135596800 AND 253402300799 THEN strftime(to_timestamp((l).closed_at) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') ELSE '' END AS closed_dt
FROM r
"""

# Record versions that landed after a newer version of the same lead had landed.
LATE_VERSIONS_SQL = r"""
WITH r AS (
  SELECT page_id, client_slug, landed_at, unnest(range(1, len(leads) + 1)) AS position, unnest(leads) AS l FROM lead_pages
),
x AS (SELECT page_id, CAST(position AS INTEGER) AS position, client_slug, landed_at, (l).id AS id, (l).updated_at AS u FROM r WHERE (l).updated_at IS NOT NULL),
w AS (
  SELECT a.page_id, a.position, a.client_slug, a.id, a.u, a.landed_at, max(b.u) AS newer
  FROM x a JOIN x b ON a.client_slug = b.client_slug AND a.id = b.id AND b.landed_at < a.landed_at
  GROUP BY ALL
)
SELECT page_id, position, client_slug, id, CAST(to_timestamp(u) AT TIME ZONE 'UTC' AS TIMESTAMP) AS updated_at,
       CAST(landed_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS landed_at, CAST(to_timestamp(newer) AT TIME ZONE 'UTC' AS TIMESTAMP) AS newer_seen
FROM w WHERE newer > u
"""

BY_QUERY.update(
    {
        "report_lost_revenue": LOST_REVENUE_SQL,
        "report_loss_reasons": LOSS_REASONS_SQL,
        "report_inbound_by_campaign": INBOUND_BY_CAMPAIGN_SQL,
        "plan_increment": INCREMENT_PLAN_SQL,
        "sync_health": SYNC_HEALTH_SQL,
        "convert_epochs": EPOCH_TEXT_SQL,
        "late_lead_versions": LATE_VERSIONS_SQL,
    }
)

_TENANT_BY_SLUG = r"tenant_slugs AS (SELECT trim(client_slug) AS slug, min(id) AS id FROM tenants GROUP BY 1)"

# Per landing folder: record ids and slugs that are not the folder tenant's.
STRICT_TENANT_CHECK_SQL = r"""
WITH """ + _TENANT_BY_SLUG + r""",
f AS (SELECT DISTINCT p.client_slug, t.id AS tid, t.slug AS tslug FROM lead_pages p LEFT JOIN tenant_slugs t ON t.slug = p.client_slug),
r AS (SELECT client_slug, (l).client_id AS cid, (l).client_slug AS cslug FROM (SELECT client_slug, unnest(leads) AS l FROM lead_pages)),
b AS (
  SELECT f.client_slug,
         list_sort(list_distinct(list(r.cid) FILTER (WHERE r.cid IS NOT NULL AND r.cid IS DISTINCT FROM f.tid))) AS bad_ids,
         list_sort(list_distinct(list(r.cslug) FILTER (WHERE r.cslug IS NOT NULL AND r.cslug IS DISTINCT FROM f.tslug))) AS bad_slugs
  FROM f LEFT JOIN r USING (client_slug) GROUP BY 1
)
SELECT f.client_slug, f.tid AS client_id, coalesce(b.bad_ids, []) AS bad_ids, coalesce(b.bad_slugs, []) AS bad_slugs,
       f.tid IS NOT NULL AND len(coalesce(b.bad_ids, [])) = 0 AND len(coalesce(b.bad_slugs, [])) = 0 AS ok
FROM f JOIN b USING (client_slug)
"""

# Every registry tenant resolved to its lowest-id integration, domain, zone and run status.
RESOLVED_TENANTS_SQL = r"""
WITH i AS (SELECT client_id, arg_min(id, id) AS iid, arg_min(account_domain, id) AS dom FROM crm_integrations GROUP BY 1),
j AS (
  SELECT t.id AS client_id, trim(t.client_slug) AS client_slug, i.iid AS integration_id,
         CASE WHEN i.iid IS NULL THEN NULL ELSE
           (SELECT CASE WHEN s = '' THEN '' WHEN lower(s) LIKE 'https://%' OR lower(s) LIKE 'http://%' THEN s ELSE 'https://' || s END
            FROM (SELECT regexp_replace(trim(coalesce(i.dom, '')), '/+$', '') AS s)) END AS account_domain,
         coalesce(t.timezone, 'Asia/Yekaterinburg') AS timezone, t.is_enabled
  FROM tenants t LEFT JOIN i ON i.client_id = t.id
)
SELECT *, CASE WHEN integration_id IS NULL THEN 'no_integration' WHEN account_domain = '' THEN 'blank_domain'
               WHEN NOT is_enabled THEN 'disabled' ELSE 'ok' END AS status
FROM j
"""

# Funnel status rows of every dictionary response.
STATUS_ROWS_SQL = r"""
WITH """ + _TENANT_BY_SLUG + r""",
p AS (SELECT snapshot_id, client_slug, landed_at, unnest(pipelines) AS p FROM pipeline_payloads),
s AS (SELECT snapshot_id, client_slug, landed_at, p, unnest((p)._embedded.statuses) AS s FROM p)
SELECT t.id AS client_id, s.client_slug, s.snapshot_id, (p).id AS pipeline_id, (p).name AS pipeline_name,
       (s).id AS status_id, (s).name AS status_name, (s).sort AS sort,
       CASE WHEN (s).is_final THEN 1 ELSE 0 END AS is_final, CASE WHEN (s).is_won THEN 1 ELSE 0 END AS is_won,
       CASE WHEN (s).is_lost THEN 1 ELSE 0 END AS is_lost, CAST(s.landed_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS updated_at
FROM s LEFT JOIN tenant_slugs t ON t.slug = s.client_slug
"""

# Each known tenant's status dimension from its latest response that has statuses.
STATUS_DIMENSION_SQL = r"""
WITH rows AS (""" + STATUS_ROWS_SQL + r"""),
latest AS (
  SELECT client_id, snapshot_id FROM (SELECT DISTINCT r.client_id, r.snapshot_id, p.landed_at FROM rows r JOIN pipeline_payloads p USING (snapshot_id) WHERE r.client_id IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY landed_at DESC, snapshot_id DESC) = 1
)
SELECT client_id, client_slug, pipeline_id, pipeline_name, status_id, status_name, coalesce(sort, 0) AS sort,
       is_final, is_won, is_lost, updated_at
FROM rows JOIN latest USING (client_id, snapshot_id)
"""

# Current leads and known budget per pipeline status, with the status name.
STATUS_SNAPSHOT_SQL = r"""
WITH cur AS (""" + CURRENT_LEADS_SQL + r"""),
dim AS (""" + STATUS_DIMENSION_SQL + r"""),
g AS (
  SELECT client_id, pipeline_id, status_id, count(*)::BIGINT AS leads,
         coalesce(sum(CASE WHEN price > 0 THEN price END), 0)::BIGINT AS budget
  FROM cur GROUP BY ALL
)
SELECT g.client_id, g.pipeline_id, g.status_id, d.status_name, g.leads, g.budget
FROM g LEFT JOIN dim d ON d.client_id = g.client_id AND d.pipeline_id = g.pipeline_id AND d.status_id = g.status_id
"""

# Replay of all landings per tenant through the watermark rule with a 10-minute overlap.
REPLAY_SQL = r"""
WITH """ + _TENANT_BY_SLUG + r""",
pg AS (
  SELECT t.id AS client_id, p.page_id, p.landed_at,
         list_filter(coalesce(p.leads, []), lambda x: x.id > 0) AS v,
         len(list_filter(coalesce(p.leads, []), lambda x: x.id IS NULL OR x.id <= 0)) AS invalid
  FROM lead_pages p JOIN tenant_slugs t ON t.slug = p.client_slug
),
w AS (
  SELECT *, list_max(list_transform(v, lambda x: x.updated_at)) AS page_max,
         max(list_max(list_transform(v, lambda x: x.updated_at))) OVER (
           PARTITION BY client_id ORDER BY landed_at, page_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS w
  FROM pg
),
c AS (
  SELECT *, CASE WHEN w IS NULL THEN len(v) ELSE len(list_filter(v, lambda x: x.updated_at >= w - 600)) END AS loaded FROM w
)
SELECT client_id, count(*)::BIGINT AS pages, sum(loaded)::BIGINT AS loaded, sum(len(v) - loaded)::BIGINT AS skipped,
       sum(invalid)::BIGINT AS invalid, CAST(to_timestamp(max(page_max)) AT TIME ZONE 'UTC' AS TIMESTAMP) AS final_watermark
FROM c GROUP BY 1
"""

BY_QUERY.update(
    {
        "check_tenant_strict": STRICT_TENANT_CHECK_SQL,
        "extract_statuses": STATUS_ROWS_SQL,
        "refresh_statuses": STATUS_DIMENSION_SQL,
        "lead_status_snapshot": STATUS_SNAPSHOT_SQL,
        "replay_increments": REPLAY_SQL,
    }
)

# Six report measures per configured pipeline and day, plus a tenant total per day.
REPORT_TOTALS_SQL = _REPORT_LEADS + r""",
bounds AS (SELECT least(min(created_date), min(closed_date)) AS lo, greatest(max(created_date), max(closed_date)) AS hi FROM l),
spine AS (
  SELECT client_id, pipeline_id, CAST(d AS DATE) AS report_date
  FROM (SELECT DISTINCT client_id, pipeline_id FROM report_pipelines), bounds, generate_series(bounds.lo, bounds.hi, INTERVAL 1 DAY) AS g(d)
),
inb AS (
  SELECT client_id, pipeline_id, created_date AS report_date, count(*) AS inbound
  FROM l WHERE source IS NOT NULL AND source <> '' AND created_date IS NOT NULL GROUP BY ALL
),
m AS (
  SELECT client_id, pipeline_id, closed_date AS report_date,
         count(*) FILTER (WHERE status_id = won_id) AS won_cnt,
         sum(CASE WHEN status_id = won_id AND price > 0 THEN price END) AS won_sum,
         count(*) FILTER (WHERE status_id = lost_id) AS lost_cnt,
         sum(CASE WHEN status_id = lost_id AND price > 0 THEN price END) AS lost_sum,
         count(*) FILTER (WHERE status_id = lost_id AND (price IS NULL OR price <= 0)) AS unknown
  FROM l WHERE closed_date IS NOT NULL GROUP BY ALL
),
p AS (
  SELECT s.client_id, s.pipeline_id, s.report_date, coalesce(inbound, 0) AS inbound, coalesce(won_cnt, 0) AS won_cnt,
         coalesce(won_sum, 0) AS won_sum, coalesce(lost_cnt, 0) AS lost_cnt, coalesce(lost_sum, 0) AS lost_sum,
         coalesce(unknown, 0) AS lost_budget_unknown_cnt
  FROM spine s LEFT JOIN inb USING (client_id, pipeline_id, report_date) LEFT JOIN m USING (client_id, pipeline_id, report_date)
)
SELECT client_id, pipeline_id, report_date, false AS is_total, inbound::BIGINT AS inbound, won_cnt::BIGINT AS won_cnt,
       won_sum::BIGINT AS won_sum, lost_cnt::BIGINT AS lost_cnt, lost_sum::BIGINT AS lost_sum,
       lost_budget_unknown_cnt::BIGINT AS lost_budget_unknown_cnt
FROM p
UNION ALL
SELECT client_id, NULL::BIGINT, report_date, true, sum(inbound)::BIGINT, sum(won_cnt)::BIGINT, sum(won_sum)::BIGINT,
       sum(lost_cnt)::BIGINT, sum(lost_sum)::BIGINT, sum(lost_budget_unknown_cnt)::BIGINT
FROM p GROUP BY client_id, report_date
"""

# Every slug seen in landings or the alias map, resolved to a tenant id and its origin.
SLUG_RESOLUTION_SQL = r"""
WITH r AS (""" + RESOLVED_TENANTS_SQL + r"""),
reg AS (SELECT client_slug, min(client_id) AS rid FROM r WHERE status NOT IN ('no_integration', 'blank_domain') GROUP BY 1),
slugs AS (
  SELECT DISTINCT trim(client_slug) AS slug FROM (SELECT client_slug FROM lead_pages UNION ALL SELECT client_slug FROM slug_aliases)
  WHERE client_slug IS NOT NULL AND trim(client_slug) <> ''
),
a AS (SELECT client_slug, min(client_id) AS aid FROM slug_aliases GROUP BY 1)
SELECT slug, coalesce(reg.rid, a.aid) AS client_id,
       CASE WHEN reg.rid IS NOT NULL THEN 'registry' WHEN a.aid IS NOT NULL THEN 'map' ELSE 'error' END AS origin
FROM slugs LEFT JOIN reg ON reg.client_slug = slugs.slug LEFT JOIN a ON a.client_slug = slugs.slug
"""

# Loss reason rows of each known tenant's latest response that has reasons, sort 0 when missing.
REASON_DIMENSION_SQL = r"""
WITH rows AS (""" + LOSS_REASON_ROWS_SQL + r"""),
latest AS (
  SELECT client_id, snapshot_id FROM (
    SELECT DISTINCT r.client_id, r.snapshot_id, p.landed_at FROM rows r JOIN reason_payloads p USING (snapshot_id)
    WHERE r.client_id IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY landed_at DESC, snapshot_id DESC) = 1
)
SELECT client_id, client_slug, loss_reason_id, loss_reason_name, created_at, updated_at, coalesce(sort, 0) AS sort
FROM rows JOIN latest USING (client_id, snapshot_id)
"""

# What each dictionary response added, removed or renamed against the tenant's previous one.
DICTIONARY_CHANGES_SQL = r"""
WITH st AS (""" + STATUS_ROWS_SQL + r"""),
rs AS (""" + LOSS_REASON_ROWS_SQL + r"""),
tenant_ids AS (SELECT trim(client_slug) AS slug, min(id) AS id FROM tenants GROUP BY 1),
resp AS (
  SELECT t.id AS client_id, 'status' AS entity, p.snapshot_id, p.landed_at FROM pipeline_payloads p JOIN tenant_ids t ON t.slug = p.client_slug
  UNION ALL
  SELECT t.id, 'reason', p.snapshot_id, p.landed_at FROM reason_payloads p JOIN tenant_ids t ON t.slug = p.client_slug
),
ord AS (
  SELECT client_id, entity, snapshot_id,
         lag(snapshot_id) OVER (PARTITION BY client_id, entity ORDER BY landed_at, snapshot_id) AS prev
  FROM resp
),
items AS (
  SELECT 'status' AS entity, snapshot_id, pipeline_id, status_id AS item_id, status_name AS name FROM st
  UNION ALL
  SELECT 'reason', snapshot_id, NULL::BIGINT, loss_reason_id, loss_reason_name FROM rs
),
cur AS (SELECT o.client_id, o.entity, o.snapshot_id, i.pipeline_id, i.item_id, i.name FROM ord o JOIN items i USING (entity, snapshot_id)),
old AS (
  SELECT o.client_id, o.entity, o.snapshot_id, i.pipeline_id, i.item_id, i.name
  FROM ord o JOIN items i ON i.entity = o.entity AND i.snapshot_id = o.prev
),
j AS (
  SELECT coalesce(c.client_id, d.client_id) AS client_id, coalesce(c.entity, d.entity) AS entity,
         coalesce(c.snapshot_id, d.snapshot_id) AS snapshot_id, coalesce(c.pipeline_id, d.pipeline_id) AS pipeline_id,
         coalesce(c.item_id, d.item_id) AS item_id,
         CASE WHEN d.item_id IS NULL THEN 'added' WHEN c.item_id IS NULL THEN 'removed'
              WHEN c.name IS DISTINCT FROM d.name THEN 'renamed' END AS change,
         d.name AS old_name, c.name AS new_name
  FROM cur c FULL OUTER JOIN old d
    ON c.client_id = d.client_id AND c.entity = d.entity AND c.snapshot_id = d.snapshot_id
   AND c.pipeline_id IS NOT DISTINCT FROM d.pipeline_id AND c.item_id = d.item_id
)
SELECT * FROM j WHERE change IS NOT NULL
"""

# Raw records changed up to the end of time (no lower bound), with NULL updated_at kept.
UPDATED_RANGE_SQL = r"""
WITH r AS (SELECT page_id, unnest(range(1, len(leads) + 1)) AS position, unnest(leads) AS l FROM lead_pages)
SELECT page_id, CAST(position AS INTEGER) AS position, (l).id AS id,
       CAST(to_timestamp((l).updated_at) AT TIME ZONE 'UTC' AS TIMESTAMP) AS updated_at
FROM r
"""

BY_QUERY.update(
    {
        "latest_lead_version": CURRENT_LEADS_SQL,
        "report_totals": REPORT_TOTALS_SQL,
        "refresh_loss_reasons": REASON_DIMENSION_SQL,
        "dimension_changes": DICTIONARY_CHANGES_SQL,
        "scan_leads_updated_range": UPDATED_RANGE_SQL,
    }
)

# Every distinct fact price as report money text.
MONEY_TEXT_SQL = r"""
SELECT price, replace(format('{:,}', coalesce(price, 0)), ',', ' ') || ' ₽' AS price_text
FROM (SELECT DISTINCT price FROM lead_facts)
"""

# Report totals over each tenant's own range of active local days.
BACKFILL_TOTALS_SQL = REPORT_TOTALS_SQL.replace(
    r"""bounds AS (SELECT least(min(created_date), min(closed_date)) AS lo, greatest(max(created_date), max(closed_date)) AS hi FROM l),
spine AS (
  SELECT client_id, pipeline_id, CAST(d AS DATE) AS report_date
  FROM (SELECT DISTINCT client_id, pipeline_id FROM report_pipelines), bounds, generate_series(bounds.lo, bounds.hi, INTERVAL 1 DAY) AS g(d)
),""",
    r"""bounds AS (
  SELECT client_id, least(min(created_date), min(closed_date)) AS lo, greatest(max(created_date), max(closed_date)) AS hi
  FROM l GROUP BY 1 HAVING least(min(created_date), min(closed_date)) IS NOT NULL
),
spine AS (
  SELECT pp.client_id, pp.pipeline_id, CAST(d AS DATE) AS report_date
  FROM (SELECT DISTINCT client_id, pipeline_id FROM report_pipelines) pp JOIN bounds USING (client_id),
       generate_series(bounds.lo, bounds.hi, INTERVAL 1 DAY) AS g(d)
),""",
)
if BACKFILL_TOTALS_SQL == REPORT_TOTALS_SQL:
    raise RuntimeError("the per-tenant range did not replace the global one")

BY_QUERY.update({"backfill_daily_reports": BACKFILL_TOTALS_SQL})
