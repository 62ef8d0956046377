"""Reference SQL for the queries, written independently of the Spark plans.

Each constant is a complete DuckDB query over the input tables registered as views under their
own names (``households``, ``ages``, ``telco``, ``affluence``, ``app_usage``,
``segment_rules``). The segment rules are spelled out rule by rule with EXISTS tests, so the
single-pass Spark plan is checked against a differently built query. Tests run both and compare.
"""

from __future__ import annotations

# Eligible member rows and the segment table, rule by rule.
_SEGMENT_CTES = """
eligible AS (
    SELECT household_id, household_size, home_state, household_members,
           unnest(household_members) AS ifa
    FROM households
    WHERE household_size BETWEEN 1 AND 9
),
flagged AS (
    SELECT e.*,
        e.household_size BETWEEN 6 AND 9 AND EXISTS (
            SELECT 1 FROM ages a WHERE a.ifa = e.ifa AND a.label IN ('35-49', '50+')) AS m_extended,
        e.household_size BETWEEN 3 AND 9 AND EXISTS (
            SELECT 1 FROM ages a WHERE a.ifa = e.ifa AND a.label = '35-49') AS m_nuclear,
        e.household_size BETWEEN 3 AND 9 AND EXISTS (
            SELECT 1 FROM ages a WHERE a.ifa = e.ifa AND a.label = '25-34') AS m_starting,
        e.household_size BETWEEN 1 AND 2 AND EXISTS (
            SELECT 1 FROM ages a WHERE a.ifa = e.ifa AND a.label = '50+') AS m_empty_nesters,
        e.household_size BETWEEN 3 AND 5 AND EXISTS (
            SELECT 1 FROM ages a WHERE a.ifa = e.ifa AND a.label = '18-24') AS m_housemates,
        e.household_size = 2 AND EXISTS (
            SELECT 1 FROM ages a WHERE a.ifa = e.ifa AND a.label IN ('18-24', '25-34')) AS m_couples,
        e.household_size = 1 AND EXISTS (
            SELECT 1 FROM ages a WHERE a.ifa = e.ifa AND a.label = '18-24') AS m_singles
    FROM eligible e
),
ext_hh AS (SELECT DISTINCT household_id FROM flagged WHERE m_extended AND household_id IS NOT NULL),
nuc_hh AS (
    SELECT DISTINCT household_id FROM flagged
    WHERE m_nuclear AND household_id IS NOT NULL
      AND household_id NOT IN (SELECT household_id FROM ext_hh)
),
start_hh AS (
    SELECT DISTINCT household_id FROM flagged
    WHERE m_starting AND household_id IS NOT NULL
      AND household_id NOT IN (SELECT household_id FROM ext_hh)
      AND household_id NOT IN (SELECT household_id FROM nuc_hh)
),
segments AS (
    SELECT DISTINCT home_state, household_id, household_members, household_size, ifa, segment FROM (
        SELECT f.*, 'extended_family' AS segment FROM flagged f WHERE household_id IN (SELECT household_id FROM ext_hh)
        UNION ALL
        SELECT f.*, 'nuclear_family' FROM flagged f WHERE household_id IN (SELECT household_id FROM nuc_hh)
        UNION ALL
        SELECT f.*, 'starting_family' FROM flagged f WHERE household_id IN (SELECT household_id FROM start_hh)
        UNION ALL
        SELECT f.*, 'empty_nesters' FROM flagged f WHERE m_empty_nesters
        UNION ALL
        SELECT f.*, 'housemates' FROM flagged f WHERE m_housemates
        UNION ALL
        SELECT f.*, 'couples' FROM flagged f WHERE m_couples
        UNION ALL
        SELECT f.*, 'singles' FROM flagged f WHERE m_singles
    ) t
)
"""

ELIGIBLE_MEMBERS_SQL = """
SELECT household_id, household_size, home_state, household_members, unnest(household_members) AS ifa
FROM households
WHERE household_size BETWEEN 1 AND 9
"""

SEGMENT_HOUSEHOLDS_SQL = f"WITH {_SEGMENT_CTES} SELECT * FROM segments"

SEGMENT_SIZES_SQL = f"""WITH {_SEGMENT_CTES}
SELECT segment, count(DISTINCT household_id) AS households, count(DISTINCT ifa) AS devices
FROM segments GROUP BY segment
"""

SEGMENT_TOTALS_SQL = f"""WITH {_SEGMENT_CTES}
SELECT
    (SELECT count(DISTINCT coalesce(household_id, chr(0))) FROM eligible) AS eligible_households,
    (SELECT count(*) FROM segments) AS segment_rows,
    (SELECT count(DISTINCT coalesce(household_id, chr(0))) FROM segments) AS households,
    (SELECT count(DISTINCT coalesce(ifa, chr(0))) FROM segments) AS devices
"""


def _one_segment(name: str) -> str:
    return f"WITH {_SEGMENT_CTES} SELECT * FROM segments WHERE segment = '{name}'"


EXTENDED_FAMILY_SEGMENT_SQL = _one_segment("extended_family")
NUCLEAR_FAMILY_SEGMENT_SQL = _one_segment("nuclear_family")
STARTING_FAMILY_SEGMENT_SQL = _one_segment("starting_family")
EMPTY_NESTERS_SEGMENT_SQL = _one_segment("empty_nesters")
HOUSEMATES_SEGMENT_SQL = _one_segment("housemates")
COUPLES_SEGMENT_SQL = _one_segment("couples")
SINGLES_SEGMENT_SQL = _one_segment("singles")


def _device_age_sql(c: str) -> str:
    """Device age in months as of 2024-10-01 from release text ``c``, null when unparseable."""
    month = (
        f"CASE substr({c}, 6, 9) WHEN 'january' THEN '01' WHEN 'february' THEN '02' "
        f"WHEN 'march' THEN '03' WHEN 'april' THEN '04' WHEN 'may' THEN '05' WHEN 'june' THEN '06' "
        f"WHEN 'july' THEN '07' WHEN 'august' THEN '08' WHEN 'september' THEN '09' "
        f"WHEN 'october' THEN '10' WHEN 'november' THEN '11' WHEN 'december' THEN '12' "
        f"ELSE substr({c}, 6, 9) END"
    )
    return (
        f"CASE WHEN regexp_full_match(substr({c}, 1, 4), '[0-9]{{4}}') "
        f"AND regexp_full_match({month}, '0[1-9]|1[0-2]') "
        f"THEN CAST((2024 - CAST(substr({c}, 1, 4) AS INTEGER)) * 12 + (10 - CAST({month} AS INTEGER)) AS DOUBLE) "
        f"END"
    )


# Connection entries, Wi-Fi flags, latest affluence, decision makers and dual-SIM devices.
_ENTRIES_CTE = """
entries AS (
    SELECT ifa, month, device_year_released, platform, device_vendor, device_category, device_model,
           cel_connections_count, wifi_connections_count,
           e.carrier AS carrier, e.carrier_con_type AS carrier_con_type,
           e.connection_brq AS connection_brq, e.mcc AS mcc, e.mnc AS mnc
    FROM (SELECT *, unnest(status_quintuples) AS e FROM telco) t
)
"""

_ENRICH_CTES = f"""{_ENTRIES_CTE},
joined_types AS (
    SELECT s.household_id, e.carrier_con_type FROM segments s JOIN entries e ON s.ifa = e.ifa
),
no_wifi_households AS (
    SELECT household_id FROM joined_types GROUP BY household_id
    HAVING NOT bool_or(coalesce(carrier_con_type = 'WIFI', false))
),
wifi AS (
    SELECT s.home_state, s.household_id, s.household_members, s.household_size, s.ifa, s.segment,
           CASE WHEN s.household_id IN (SELECT household_id FROM no_wifi_households) THEN 0 ELSE 1 END AS has_wifi
    FROM segments s
),
latest AS (
    SELECT ifa, month, final_score, final_affluence, state_only FROM (
        SELECT *, row_number() OVER (
            PARTITION BY ifa ORDER BY month DESC NULLS LAST, final_score DESC NULLS LAST,
            final_affluence ASC NULLS LAST, state_only ASC NULLS LAST) AS rn
        FROM affluence WHERE ifa IS NOT NULL
    ) t WHERE rn = 1
),
ranked AS (
    SELECT w.*, l.month, l.final_score, l.final_affluence, l.state_only,
           CAST(row_number() OVER (
               PARTITION BY w.household_id ORDER BY l.final_score DESC NULLS LAST, w.ifa ASC NULLS LAST,
               w.segment ASC NULLS LAST, w.household_size ASC NULLS LAST, w.home_state ASC NULLS LAST,
               w.household_members ASC NULLS LAST) AS INTEGER) AS affluence_rank
    FROM wifi w JOIN latest l ON w.ifa = l.ifa
),
dm AS (
    SELECT *, CASE WHEN affluence_rank = 1 THEN 1 ELSE 0 END AS decision_maker,
           CASE WHEN affluence_rank = 1 THEN 'decision_maker' ELSE 'member' END AS role
    FROM ranked
),
dual AS (
    SELECT ifa, count(DISTINCT carrier) AS sims, 1 AS dual_sim FROM entries
    WHERE carrier_con_type = 'CELLULAR' AND carrier IS NOT NULL
    GROUP BY ifa HAVING count(DISTINCT carrier) > 1
),
seglist AS (
    SELECT * FROM (VALUES ('starting_family'), ('nuclear_family'), ('extended_family'), ('singles'),
                          ('couples'), ('empty_nesters'), ('housemates')) v(segment)
)
"""

_ALL = f"WITH {_SEGMENT_CTES}, {_ENRICH_CTES}"


def _top(inner: str, measure: str, key: str, k: int = 20) -> str:
    return (
        f"{_ALL}, grouped AS ({inner}) SELECT * EXCLUDE (rn) FROM ("
        f"SELECT *, row_number() OVER (PARTITION BY segment ORDER BY {measure} DESC NULLS LAST, "
        f"{key} ASC NULLS LAST) AS rn FROM grouped) t WHERE rn <= {k}"
    )


CONNECTION_ENTRIES_SQL = f"WITH {_ENTRIES_CTE} SELECT * FROM entries"

DEVICE_AGE_SQL = f"""
SELECT DISTINCT ifa, device_year_released, {_device_age_sql('device_year_released')} AS device_age FROM telco
"""

HOUSEHOLD_WIFI_FLAGS_SQL = f"{_ALL} SELECT * FROM wifi"

LATEST_AFFLUENCE_SQL = f"""
SELECT ifa, month, final_score, final_affluence, state_only FROM (
    SELECT *, row_number() OVER (
        PARTITION BY ifa ORDER BY month DESC NULLS LAST, final_score DESC NULLS LAST,
        final_affluence ASC NULLS LAST, state_only ASC NULLS LAST) AS rn
    FROM affluence WHERE ifa IS NOT NULL
) t WHERE rn = 1
"""

DECISION_MAKERS_SQL = f"{_ALL} SELECT * FROM dm"

DUAL_SIM_DEVICES_SQL = f"{_ALL} SELECT * FROM dual"

ROLE_COUNTS_SQL = f"""{_ALL}
SELECT segment, role, count(DISTINCT household_id) AS households, count(DISTINCT ifa) AS devices
FROM dm GROUP BY segment, role
"""

AVG_HOUSEHOLD_SIZE_SQL = f"""{_ALL}
SELECT s.segment, avg(w.household_size) AS avg_size FROM seglist s LEFT JOIN wifi w ON w.segment = s.segment
GROUP BY s.segment
"""

AFFLUENCE_DISTRIBUTION_SQL = _top(
    "SELECT w.segment, d.final_affluence, count(DISTINCT w.ifa) AS devices "
    "FROM wifi w JOIN dm d ON w.ifa = d.ifa GROUP BY w.segment, d.final_affluence",
    "devices", "final_affluence",
)

TOP_STATES_SQL = _top(
    "SELECT w.segment, d.home_state, count(DISTINCT d.household_id) AS households "
    "FROM wifi w JOIN dm d ON w.ifa = d.ifa GROUP BY w.segment, d.home_state",
    "households", "home_state",
)

KNOWN_STATE_HOUSEHOLDS_SQL = f"""{_ALL}
SELECT s.segment, coalesce(k.households, 0) AS households FROM seglist s LEFT JOIN (
    SELECT segment, count(DISTINCT household_id) AS households FROM wifi WHERE home_state <> 'None'
    GROUP BY segment) k ON k.segment = s.segment
"""


def _carriers(role: str) -> str:
    return _top(
        "SELECT d.segment, e.carrier, count(DISTINCT d.ifa) AS devices FROM dm d JOIN entries e ON d.ifa = e.ifa "
        f"WHERE d.role = '{role}' AND e.carrier_con_type = 'CELLULAR' GROUP BY d.segment, e.carrier",
        "devices", "carrier",
    )


DM_CARRIERS_SQL = _carriers("decision_maker")
MEMBER_CARRIERS_SQL = _carriers("member")

DUAL_SIM_HOUSEHOLDS_SQL = f"""{_ALL}
SELECT s.segment, coalesce(h.households, 0) AS households FROM seglist s LEFT JOIN (
    SELECT segment, count(*) AS households FROM (
        SELECT segment, household_id FROM wifi WHERE ifa IN (SELECT ifa FROM dual)
        GROUP BY segment, household_id HAVING count(*) >= 1) x
    GROUP BY segment) h ON h.segment = s.segment
"""


def _device_age_by_role(role: str) -> str:
    return f"""{_ALL}
SELECT s.segment, a.avg_device_age FROM seglist s LEFT JOIN (
    SELECT d.segment, avg({_device_age_sql('e.device_year_released')}) AS avg_device_age
    FROM dm d JOIN entries e ON d.ifa = e.ifa WHERE d.role = '{role}' GROUP BY d.segment) a
ON a.segment = s.segment
"""


DM_DEVICE_AGE_SQL = _device_age_by_role("decision_maker")
MEMBER_DEVICE_AGE_SQL = _device_age_by_role("member")


def _by_attribute(role: str, column: str, measure: str, k: int | None) -> str:
    agg = "count(DISTINCT d.ifa) AS devices" if measure == "devices" else "count(*) AS connection_rows"
    inner = (
        f"SELECT d.segment, e.{column}, {agg} FROM dm d JOIN entries e ON d.ifa = e.ifa "
        f"WHERE d.role = '{role}' GROUP BY d.segment, e.{column}"
    )
    if k is None:
        return f"{_ALL} {inner}"
    return _top(inner, measure, column, k)


DM_DEVICE_CATEGORIES_SQL = _by_attribute("decision_maker", "device_category", "devices", None)
DM_DEVICE_VENDORS_SQL = _by_attribute("decision_maker", "device_vendor", "devices", 20)
DM_PLATFORMS_SQL = _by_attribute("decision_maker", "platform", "devices", None)
MEMBER_DEVICE_CATEGORIES_SQL = _by_attribute("member", "device_category", "connection_rows", None)
MEMBER_PLATFORMS_SQL = _by_attribute("member", "platform", "connection_rows", None)
MEMBER_DEVICE_VENDORS_SQL = _by_attribute("member", "device_vendor", "connection_rows", 20)


def _top_apps(role: str) -> str:
    return _top(
        "SELECT d.segment, a.app_l1_name, CAST(sum(a.brq_count) AS BIGINT) AS sum_brq "
        f"FROM dm d JOIN app_usage a ON d.ifa = a.ifa WHERE d.role = '{role}' GROUP BY d.segment, a.app_l1_name",
        "sum_brq", "app_l1_name",
    )


def _app_total(role: str) -> str:
    return f"""{_ALL}
SELECT s.segment, t.sum_brq FROM seglist s LEFT JOIN (
    SELECT d.segment, CAST(sum(a.brq_count) AS BIGINT) AS sum_brq
    FROM dm d JOIN app_usage a ON d.ifa = a.ifa WHERE d.role = '{role}' GROUP BY d.segment) t
ON t.segment = s.segment
"""


DM_TOP_APPS_SQL = _top_apps("decision_maker")
MEMBER_TOP_APPS_SQL = _top_apps("member")
DM_APP_TOTAL_SQL = _app_total("decision_maker")
MEMBER_APP_TOTAL_SQL = _app_total("member")

CONNECTION_COUNTS_SQL = f"""{_ALL}
SELECT s.segment, c.wifi_connections_count, c.cel_connections_count FROM seglist s LEFT JOIN (
    SELECT w.segment, CAST(sum(e.wifi_connections_count) AS BIGINT) AS wifi_connections_count,
           CAST(sum(e.cel_connections_count) AS BIGINT) AS cel_connections_count
    FROM wifi w JOIN entries e ON w.ifa = e.ifa GROUP BY w.segment) c
ON c.segment = s.segment
"""

TRAFFIC_BY_CONNECTION_TYPE_SQL = f"""{_ALL}
SELECT w.segment, e.carrier_con_type, CAST(round(sum(e.connection_brq)) AS DECIMAL(20, 0)) AS sum_brq
FROM wifi w JOIN entries e ON w.ifa = e.ifa GROUP BY w.segment, e.carrier_con_type
"""

HOME_ISPS_SQL = _top(
    "SELECT w.segment, e.carrier, count(DISTINCT w.ifa) AS devices FROM wifi w JOIN entries e ON w.ifa = e.ifa "
    "WHERE e.carrier_con_type = 'WIFI' GROUP BY w.segment, e.carrier",
    "devices", "carrier",
)

NO_WIFI_CONNECTION_TYPES_SQL = f"""{_ALL}
SELECT DISTINCT w.segment, e.carrier_con_type FROM wifi w JOIN entries e ON w.ifa = e.ifa WHERE w.has_wifi = 0
"""

NO_WIFI_REACH_SQL = f"""{_ALL}
SELECT s.segment, coalesce(r.devices, 0) AS devices, coalesce(r.households, 0) AS households
FROM seglist s LEFT JOIN (
    SELECT segment, count(DISTINCT ifa) AS devices, count(DISTINCT household_id) AS households
    FROM wifi WHERE has_wifi = 0 AND ifa IN (SELECT ifa FROM entries) GROUP BY segment) r
ON r.segment = s.segment
"""

RULE_DRIVEN_SEGMENTATION_SQL = """
WITH eligible AS (
    SELECT DISTINCT household_id, household_size, home_state, household_members, ifa FROM (
        SELECT household_id, household_size, home_state, household_members, unnest(household_members) AS ifa
        FROM households WHERE household_size BETWEEN 1 AND 9) t
),
rules AS (SELECT * FROM segment_rules WHERE enabled),
matches AS (
    SELECT e.*, r.rule_id, r.segment, r.scope, r.precedence
    FROM eligible e JOIN rules r ON e.household_size BETWEEN r.min_size AND r.max_size
    WHERE EXISTS (SELECT 1 FROM ages a WHERE a.ifa = e.ifa AND list_contains(r.bands, a.label))
),
household_pick AS (
    SELECT household_id, segment FROM (
        SELECT household_id, segment,
               row_number() OVER (PARTITION BY household_id ORDER BY precedence NULLS LAST, rule_id) AS rn
        FROM matches WHERE scope = 'household' AND household_id IS NOT NULL) t
    WHERE rn = 1
)
SELECT e.home_state, e.household_id, e.household_members, e.household_size, e.ifa, h.segment
FROM eligible e JOIN household_pick h ON e.household_id = h.household_id
UNION
SELECT home_state, household_id, household_members, household_size, ifa, segment FROM matches WHERE scope = 'member'
"""

SEGMENT_OVERLAP_SQL = f"""{_ALL},
pairs AS (SELECT a.segment AS segment_a, b.segment AS segment_b FROM seglist a JOIN seglist b ON a.segment < b.segment),
shared_households AS (
    SELECT p.segment_a, p.segment_b, count(DISTINCT x.household_id) AS households
    FROM pairs p JOIN segments x ON x.segment = p.segment_a
    JOIN segments y ON y.segment = p.segment_b AND y.household_id = x.household_id
    GROUP BY p.segment_a, p.segment_b),
shared_devices AS (
    SELECT p.segment_a, p.segment_b, count(DISTINCT x.ifa) AS devices
    FROM pairs p JOIN segments x ON x.segment = p.segment_a
    JOIN segments y ON y.segment = p.segment_b AND y.ifa = x.ifa
    GROUP BY p.segment_a, p.segment_b)
SELECT p.segment_a, p.segment_b, coalesce(h.households, 0) AS households, coalesce(d.devices, 0) AS devices
FROM pairs p
LEFT JOIN shared_households h ON h.segment_a = p.segment_a AND h.segment_b = p.segment_b
LEFT JOIN shared_devices d ON d.segment_a = p.segment_a AND d.segment_b = p.segment_b
"""

SHARED_DEVICES_SQL = f"""WITH {_SEGMENT_CTES}
SELECT ifa, count(DISTINCT household_id) AS households FROM eligible WHERE ifa IS NOT NULL
GROUP BY ifa HAVING count(DISTINCT household_id) >= 2
"""

_FOLDED_STATE = "lower(regexp_replace(home_state, '^\\s+|\\s+$', '', 'g'))"

STATE_SEGMENT_COUNTS_SQL = f"""WITH {_SEGMENT_CTES}
SELECT CASE WHEN {_FOLDED_STATE} IN ('', 'none') THEN NULL ELSE {_FOLDED_STATE} END AS state,
       segment, count(DISTINCT household_id) AS households
FROM segments GROUP BY 1, 2
"""

CARRIER_REACH_BY_MONTH_SQL = f"""{_ALL}
SELECT s.segment, e.month, e.carrier, count(DISTINCT s.ifa) AS devices
FROM segments s JOIN entries e ON s.ifa = e.ifa WHERE e.carrier_con_type = 'CELLULAR'
GROUP BY s.segment, e.month, e.carrier
"""

DEVICE_RELEASE_COHORTS_SQL = f"""WITH {_SEGMENT_CTES}
SELECT s.segment,
       CASE WHEN {_device_age_sql('t.device_year_released')} IS NOT NULL
            THEN CAST(substr(t.device_year_released, 1, 4) AS INTEGER) END AS release_year,
       count(DISTINCT s.ifa) AS devices
FROM segments s JOIN telco t ON s.ifa = t.ifa GROUP BY 1, 2
"""

SEGMENT_APP_AFFINITY_SQL = f"""WITH {_SEGMENT_CTES},
seg_devices AS (SELECT DISTINCT segment, ifa FROM segments WHERE ifa IS NOT NULL),
app_rows AS (SELECT ifa, app_l1_name, brq_count FROM app_usage WHERE app_l1_name IS NOT NULL),
per_segment AS (
    SELECT d.segment, a.app_l1_name, sum(a.brq_count) AS brq
    FROM seg_devices d JOIN app_rows a ON d.ifa = a.ifa GROUP BY d.segment, a.app_l1_name
    HAVING sum(a.brq_count) IS NOT NULL),
segment_total AS (SELECT segment, sum(brq) AS total FROM per_segment GROUP BY segment),
everyone AS (
    SELECT a.app_l1_name, sum(a.brq_count) AS brq
    FROM (SELECT DISTINCT ifa FROM seg_devices) u JOIN app_rows a ON u.ifa = a.ifa GROUP BY a.app_l1_name),
everyone_total AS (SELECT sum(brq) AS total FROM everyone),
everyone_share AS (
    SELECT e.app_l1_name, CAST(e.brq AS DOUBLE) / nullif(CAST(t.total AS DOUBLE), 0) AS all_share
    FROM everyone e, everyone_total t)
SELECT p.segment, p.app_l1_name, CAST(p.brq AS BIGINT) AS brq,
       CAST(p.brq AS DOUBLE) / nullif(CAST(t.total AS DOUBLE), 0) AS share,
       (CAST(p.brq AS DOUBLE) / nullif(CAST(t.total AS DOUBLE), 0)) / nullif(s.all_share, 0) AS affinity
FROM per_segment p JOIN segment_total t ON t.segment = p.segment
LEFT JOIN everyone_share s ON s.app_l1_name = p.app_l1_name
"""

_DUAL_SIM_HOUSEHOLDS = """
    SELECT segment, count(*) AS households FROM (
        SELECT segment, household_id FROM wifi WHERE ifa IN (SELECT ifa FROM dual)
        GROUP BY segment, household_id HAVING count(*) >= 1) x
    GROUP BY segment
"""

SEGMENT_SCORECARD_SQL = f"""{_ALL}
SELECT s.segment,
       coalesce(m.households, 0) AS households, coalesce(m.devices, 0) AS devices, m.avg_size,
       coalesce(m.known_state_households, 0) AS known_state_households,
       coalesce(m.wifi_households, 0) AS wifi_households,
       coalesce(m.no_wifi_households, 0) AS no_wifi_households,
       coalesce(d.households, 0) AS dual_sim_households,
       coalesce(k.households, 0) AS decision_maker_households
FROM seglist s
LEFT JOIN (
    SELECT segment, count(DISTINCT household_id) AS households, count(DISTINCT ifa) AS devices,
           avg(household_size) AS avg_size,
           count(DISTINCT household_id) FILTER (WHERE home_state <> 'None') AS known_state_households,
           count(DISTINCT household_id) FILTER (WHERE has_wifi = 1) AS wifi_households,
           count(DISTINCT household_id) FILTER (WHERE has_wifi = 0) AS no_wifi_households
    FROM wifi GROUP BY segment) m ON m.segment = s.segment
LEFT JOIN ({_DUAL_SIM_HOUSEHOLDS}) d ON d.segment = s.segment
LEFT JOIN (
    SELECT segment, count(DISTINCT household_id) AS households FROM dm WHERE role = 'decision_maker'
    GROUP BY segment) k ON k.segment = s.segment
"""

HOUSEHOLD_TARGETING_PROFILE_SQL = f"""{_ALL}
SELECT w.household_id, list_sort(list_distinct(list(w.segment))) AS segments,
       count(DISTINCT w.ifa) AS devices, max(w.has_wifi) AS has_wifi,
       min(k.decision_maker_ifa) AS decision_maker_ifa,
       count(DISTINCT w.ifa) FILTER (WHERE w.ifa IN (SELECT ifa FROM dual)) AS dual_sim_devices
FROM wifi w LEFT JOIN (
    SELECT household_id, min(ifa) AS decision_maker_ifa FROM dm WHERE role = 'decision_maker'
    GROUP BY household_id) k ON k.household_id = w.household_id
GROUP BY w.household_id
"""

DEVICE_PROFILE_SQL = f"""{_ALL},
seg AS (SELECT ifa, list_sort(list_distinct(list(segment))) AS segments FROM segments
        WHERE ifa IS NOT NULL GROUP BY ifa),
valid_bands AS (SELECT ifa, list_sort(list_distinct(list(label))) AS bands FROM ages
                WHERE label IN ('18-24', '25-34', '35-49', '50+') GROUP BY ifa),
totals AS (SELECT ifa, CAST(sum(brq_count) AS BIGINT) AS total_brq FROM app_usage GROUP BY ifa)
SELECT seg.ifa, seg.segments, coalesce(b.bands, CAST([] AS VARCHAR[])) AS bands,
       l.final_affluence, l.final_score, CASE WHEN d.ifa IS NULL THEN 0 ELSE 1 END AS dual_sim, t.total_brq
FROM seg LEFT JOIN valid_bands b ON b.ifa = seg.ifa LEFT JOIN latest l ON l.ifa = seg.ifa
LEFT JOIN dual d ON d.ifa = seg.ifa LEFT JOIN totals t ON t.ifa = seg.ifa
"""

SEGMENT_AUDIENCE_EXPORT_SQL = f"""{_ALL}
SELECT segment, ifa, count(DISTINCT household_id) AS households, max(final_affluence) AS final_affluence
FROM dm WHERE role = 'decision_maker' AND segment IN ('nuclear_family', 'starting_family')
GROUP BY segment, ifa
"""

SNAPSHOT_INVENTORY_SQL = """
SELECT source, period, count(*) AS row_count, count(DISTINCT ifa) AS devices FROM (
    SELECT 'ages' AS source, strftime(run_date, '%Y-%m-%d') AS period, ifa FROM ages
    UNION ALL SELECT 'telco', month, ifa FROM telco
    UNION ALL SELECT 'affluence', month, ifa FROM affluence
    UNION ALL SELECT 'app_usage', month, ifa FROM app_usage
) t GROUP BY source, period
"""

# Microseconds from the end of a yyyyMM month (first instant of the next month, UTC) to arrival.
_DELAY_US = (
    "CASE WHEN regexp_full_match(month, '[0-9]{4}(0[1-9]|1[0-2])') "
    "THEN epoch_us(received_at) - epoch_us(strptime(month, '%Y%m') + INTERVAL 1 MONTH) END"
)
_LATE = f"coalesce(({_DELAY_US}) > 30 * 86400000000, false)"

LATE_ARRIVALS_REPORT_SQL = f"""
SELECT source, month, count(*) AS rows, count(*) FILTER (WHERE late) AS late_rows,
       max(CAST(floor(delay_us / 86400000000) AS BIGINT)) AS max_delay_days
FROM (
    SELECT 'telco' AS source, month, {_LATE} AS late, {_DELAY_US} AS delay_us FROM telco
    UNION ALL
    SELECT 'app_usage', month, {_LATE}, {_DELAY_US} FROM app_usage
) t GROUP BY source, month
"""

STREAMING_APP_USAGE_TOTALS_SQL = f"""
SELECT month, app_l1_name, count(*) FILTER (WHERE NOT late) AS rows,
       CAST(sum(brq_count) FILTER (WHERE NOT late) AS BIGINT) AS sum_brq,
       count(*) FILTER (WHERE late) AS late_rows
FROM (SELECT *, {_LATE} AS late FROM app_usage) t GROUP BY month, app_l1_name
"""

STREAMING_CONNECTION_TYPE_TOTALS_SQL = f"""WITH {_ENTRIES_CTE.replace('SELECT ifa, month,', 'SELECT ifa, month, received_at,')}
SELECT month, carrier_con_type, count(*) FILTER (WHERE NOT late) AS entries,
       sum(connection_brq) FILTER (WHERE NOT late) AS sum_brq,
       count(*) FILTER (WHERE late) AS late_entries
FROM (SELECT *, {_LATE} AS late FROM entries) t GROUP BY month, carrier_con_type
"""

STREAMING_LATEST_AFFLUENCE_SQL = LATEST_AFFLUENCE_SQL
STREAMING_DUAL_SIM_DEVICES_SQL = DUAL_SIM_DEVICES_SQL

INPUT_QUALITY_REPORT_SQL = f"""
SELECT 'households' AS source, c."check", c.failing, t.total FROM (
    SELECT count(*) AS total,
        count(*) FILTER (WHERE household_size IS NULL OR household_size NOT BETWEEN 1 AND 9) AS size_out_of_range,
        count(*) FILTER (WHERE household_members IS NULL OR len(household_members) = 0) AS no_members,
        count(*) FILTER (WHERE household_members IS NOT NULL AND household_size IS NOT NULL
                         AND len(household_members) <> household_size) AS size_mismatch,
        count(*) FILTER (WHERE home_state IS NULL OR home_state = 'None') AS state_unknown
    FROM households) t,
LATERAL (VALUES ('size_out_of_range', t.size_out_of_range), ('no_members', t.no_members),
                ('size_mismatch', t.size_mismatch), ('state_unknown', t.state_unknown)) c("check", failing)
UNION ALL
SELECT 'ages', 'bad_label',
       count(*) FILTER (WHERE label IS NULL OR label NOT IN ('18-24', '25-34', '35-49', '50+')), count(*) FROM ages
UNION ALL
SELECT 'telco', c."check", c.failing, t.total FROM (
    SELECT count(*) AS total,
        count(*) FILTER (WHERE ({_device_age_sql('device_year_released')}) IS NULL) AS bad_release,
        count(*) FILTER (WHERE status_quintuples IS NULL OR len(status_quintuples) = 0) AS no_entries,
        count(*) FILTER (WHERE len(list_filter(status_quintuples, lambda e: e.carrier_con_type IS NULL
                               OR e.carrier_con_type NOT IN ('CELLULAR', 'WIFI'))) > 0) AS bad_connection_type
    FROM telco) t,
LATERAL (VALUES ('bad_release', t.bad_release), ('no_entries', t.no_entries),
                ('bad_connection_type', t.bad_connection_type)) c("check", failing)
UNION ALL
SELECT 'affluence', 'no_score', count(*) FILTER (WHERE final_score IS NULL), count(*) FROM affluence
UNION ALL
SELECT 'app_usage', c."check", c.failing, t.total FROM (
    SELECT count(*) AS total,
        count(*) FILTER (WHERE brq_count IS NULL OR brq_count < 0) AS bad_count,
        count(*) FILTER (WHERE app_l1_name IS NULL) AS no_category
    FROM app_usage) t,
LATERAL (VALUES ('bad_count', t.bad_count), ('no_category', t.no_category)) c("check", failing)
"""

SEGMENT_TABLE_CHECKS_SQL = f"""{_ALL}
SELECT 'duplicate_rows' AS "check", CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS violations FROM (
    SELECT count(*) AS n FROM segments
    GROUP BY home_state, household_id, household_members, household_size, ifa, segment) d
UNION ALL
SELECT 'size_out_of_range', count(*) FROM segments
WHERE household_size IS NULL OR household_size NOT BETWEEN 1 AND 9
UNION ALL
SELECT 'family_overlap', count(*) FROM segments WHERE household_id IN (
    SELECT household_id FROM segments WHERE segment IN ('extended_family', 'nuclear_family', 'starting_family')
    GROUP BY household_id HAVING count(DISTINCT segment) > 1)
UNION ALL
SELECT 'unknown_segment', count(*) FROM segments WHERE segment IS NULL OR segment NOT IN (SELECT segment FROM seglist)
UNION ALL
SELECT 'decision_maker_count', count(*) FROM (
    SELECT household_id FROM dm GROUP BY household_id HAVING sum(decision_maker) <> 1) x
UNION ALL
SELECT 'wifi_contradiction', count(*) FROM wifi w WHERE w.has_wifi = 0 AND w.household_id IN (
    SELECT s.household_id FROM segments s JOIN entries e ON s.ifa = e.ifa WHERE e.carrier_con_type = 'WIFI')
"""

HOUSEHOLD_DEVICE_CLUSTERS_SQL = f"""WITH RECURSIVE {_SEGMENT_CTES},
links AS (SELECT DISTINCT household_id, ifa FROM eligible WHERE ifa IS NOT NULL AND household_id IS NOT NULL),
neighbours AS (SELECT DISTINCT a.household_id AS a, b.household_id AS b FROM links a JOIN links b ON a.ifa = b.ifa),
nodes AS (SELECT DISTINCT household_id FROM eligible WHERE household_id IS NOT NULL),
reach(household_id, other) AS (
    SELECT household_id, household_id FROM nodes
    UNION
    SELECT r.household_id, n.b FROM reach r JOIN neighbours n ON n.a = r.other),
labels AS (SELECT household_id, min(other) AS cluster_id FROM reach GROUP BY household_id)
SELECT household_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM labels
"""

HOME_ISP_HOUSEHOLDS_SQL = _top(
    "SELECT s.segment, e.carrier, count(DISTINCT s.household_id) AS households "
    "FROM segments s JOIN entries e ON s.ifa = e.ifa WHERE e.carrier_con_type = 'WIFI' "
    "GROUP BY s.segment, e.carrier",
    "households", "carrier",
)

SEGMENT_APP_TREND_SQL = f"""WITH {_SEGMENT_CTES}
SELECT s.segment, a.month, a.app_l1_name, CAST(sum(a.brq_count) AS BIGINT) AS sum_brq
FROM segments s JOIN app_usage a ON s.ifa = a.ifa GROUP BY s.segment, a.month, a.app_l1_name
"""

# Segment table read from ages.prediction: the same rules over ages whose label is the class's band.
_PREDICTED_AGES = """ages AS (
    SELECT ifa, CASE WHEN prediction = 0 THEN '18-24' WHEN prediction = 1 THEN '25-34'
                     WHEN prediction = 2 THEN '35-49' WHEN prediction = 3 THEN '50+' END AS label
    FROM main.ages
)"""

AGE_COLUMN_IMPACT_SQL = f"""
WITH by_label AS (WITH {_SEGMENT_CTES} SELECT * FROM segments),
by_prediction AS (WITH {_PREDICTED_AGES}, {_SEGMENT_CTES} SELECT * FROM segments),
names AS (
    SELECT * FROM (VALUES ('starting_family'), ('nuclear_family'), ('extended_family'), ('singles'),
                          ('couples'), ('empty_nesters'), ('housemates')) v(segment)
)
SELECT segment,
    (SELECT count(DISTINCT household_id) FROM by_label l WHERE l.segment = n.segment) AS label_households,
    (SELECT count(DISTINCT household_id) FROM by_prediction p WHERE p.segment = n.segment) AS prediction_households,
    (SELECT count(DISTINCT l.household_id) FROM by_label l WHERE l.segment = n.segment AND EXISTS (
        SELECT 1 FROM by_prediction p WHERE p.segment = l.segment AND p.household_id = l.household_id)) AS common_households,
    (SELECT count(DISTINCT ifa) FROM by_label l WHERE l.segment = n.segment) AS label_devices,
    (SELECT count(DISTINCT ifa) FROM by_prediction p WHERE p.segment = n.segment) AS prediction_devices,
    (SELECT count(DISTINCT l.ifa) FROM by_label l WHERE l.segment = n.segment AND EXISTS (
        SELECT 1 FROM by_prediction p WHERE p.segment = l.segment AND p.ifa = l.ifa)) AS common_devices
FROM names n
"""


def _coverage(feed: str) -> str:
    return f"""
    SELECT n.segment, '{feed}' AS feed, count(d.ifa) AS devices,
        count(CASE WHEN d.ifa IN (SELECT ifa FROM {feed} WHERE ifa IS NOT NULL) THEN 1 END) AS found_devices,
        count(CASE WHEN lower(trim(d.ifa)) IN (SELECT lower(trim(ifa)) FROM {feed} WHERE ifa IS NOT NULL) THEN 1 END)
            AS folded_devices
    FROM seglist n LEFT JOIN (SELECT DISTINCT segment, ifa FROM segments WHERE ifa IS NOT NULL) d USING (segment)
    GROUP BY n.segment"""


FEED_COVERAGE_SQL = f"{_ALL} {' UNION ALL '.join(map(_coverage, ('ages', 'telco', 'affluence', 'app_usage')))}"

CARRIER_SWITCHING_SQL = f"""{_ALL},
sums AS (
    SELECT ifa, month, lower(trim(carrier)) AS carrier, round(sum(coalesce(connection_brq, 0)), 2) AS brq
    FROM entries WHERE carrier_con_type = 'CELLULAR' AND trim(carrier) <> '' GROUP BY ALL
),
main_carrier AS (
    SELECT * FROM sums s WHERE NOT EXISTS (
        SELECT 1 FROM sums o WHERE o.ifa = s.ifa AND o.month = s.month
        AND (o.brq > s.brq OR o.brq = s.brq AND o.carrier < s.carrier))
)
SELECT g.segment, t.month, f.carrier AS from_carrier, t.carrier AS to_carrier, count(DISTINCT g.ifa) AS devices
FROM main_carrier t JOIN main_carrier f ON f.ifa = t.ifa
    AND f.month = (SELECT max(month) FROM main_carrier b WHERE b.ifa = t.ifa AND b.month < t.month)
JOIN segments g ON g.ifa = t.ifa
GROUP BY ALL
"""

_KNOWN_STATE = "nullif(nullif(lower(regexp_replace({}, '^\\s+|\\s+$', '', 'g')), ''), 'none')"

INFERRED_HOME_STATES_SQL = f"""{_ALL},
homeless AS (
    SELECT household_id FROM eligible GROUP BY household_id HAVING count({_KNOWN_STATE.format('home_state')}) = 0
),
ballots AS (
    SELECT DISTINCT e.household_id, e.ifa, {_KNOWN_STATE.format('l.state_only')} AS state
    FROM eligible e JOIN homeless USING (household_id) JOIN latest l ON l.ifa = e.ifa
),
counts AS (SELECT household_id, state, count(*) AS votes FROM ballots WHERE state IS NOT NULL GROUP BY ALL)
SELECT h.household_id,
    (SELECT c.state FROM counts c WHERE c.household_id = h.household_id ORDER BY votes DESC, state LIMIT 1) AS inferred_state,
    coalesce((SELECT max(votes) FROM counts c WHERE c.household_id = h.household_id), 0) AS votes,
    CAST(coalesce((SELECT sum(votes) FROM counts c WHERE c.household_id = h.household_id), 0) AS BIGINT) AS voters
FROM homeless h
"""

# The segment table of every snapshot at once: an id stands for a household in one snapshot.
_SNAPSHOT_CTES = f"""
households AS (
    SELECT snapshot || household_id AS household_id, household_size, home_state, household_members
    FROM household_snapshots
), {_SEGMENT_CTES},
stays AS (SELECT DISTINCT substr(household_id, 1, 6) AS snapshot, substr(household_id, 7) AS household_id, segment FROM segments)
"""

SEGMENT_MIGRATION_SQL = f"""WITH {_SNAPSHOT_CTES},
present AS (
    SELECT household_id FROM household_snapshots WHERE snapshot = '202404'
    INTERSECT SELECT household_id FROM household_snapshots WHERE snapshot = '202406'
),
sides AS (
    SELECT household_id,
        list_sort(coalesce((SELECT list(segment) FROM stays s WHERE s.household_id = p.household_id AND snapshot = '202404'), []))
            AS from_segments,
        list_sort(coalesce((SELECT list(segment) FROM stays s WHERE s.household_id = p.household_id AND snapshot = '202406'), []))
            AS to_segments
    FROM present p
)
SELECT * FROM sides WHERE from_segments <> to_segments
"""

SEGMENT_HISTORY_SQL = f"""WITH {_SNAPSHOT_CTES},
timeline AS (SELECT snapshot, row_number() OVER (ORDER BY snapshot) AS place FROM (SELECT DISTINCT snapshot FROM household_snapshots)),
placed AS (
    SELECT household_id, segment, snapshot, place,
        place - row_number() OVER (PARTITION BY household_id, segment ORDER BY place) AS run
    FROM stays JOIN timeline USING (snapshot)
)
SELECT household_id, segment, min(snapshot) AS valid_from, max(snapshot) AS valid_to, count(*) AS snapshots,
    max(place) = (SELECT max(place) FROM timeline) AS is_current
FROM placed GROUP BY household_id, segment, run
"""

_NAMED_SUBSET = " || ".join(
    f"CASE WHEN grouping({d}) = 0 THEN ['{d}'] ELSE [] END" for d in ("segment", "state", "final_affluence", "has_wifi"))

AUDIENCE_CUBE_SQL = f"""{_ALL},
base AS (
    SELECT w.household_id, w.ifa, w.segment, {_KNOWN_STATE.format('w.home_state')} AS state, l.final_affluence, w.has_wifi
    FROM wifi w LEFT JOIN latest l ON w.ifa = l.ifa
)
SELECT {_NAMED_SUBSET} AS grouped_by, segment, state, final_affluence, has_wifi,
    count(DISTINCT household_id) AS households, count(DISTINCT ifa) AS devices
FROM base GROUP BY CUBE (segment, state, final_affluence, has_wifi)
HAVING count(*) > 0
"""

FAMILY_PLAN_LEADS_SQL = f"""{_ALL},
sums AS (
    SELECT ifa, month, lower(trim(carrier)) AS carrier, round(sum(coalesce(connection_brq, 0)), 2) AS brq
    FROM entries WHERE carrier_con_type = 'CELLULAR' AND trim(carrier) <> '' GROUP BY ALL
),
newest AS (
    SELECT ifa, carrier FROM (
        SELECT *, row_number() OVER (PARTITION BY ifa ORDER BY month DESC, brq DESC, carrier) AS rn FROM sums) t WHERE rn = 1
),
devices AS (
    SELECT DISTINCT household_id, ifa, carrier FROM eligible JOIN newest USING (ifa)
    WHERE ifa <> '00000000-0000-0000-0000-000000000000'
)
SELECT d.household_id, d.carrier, count(DISTINCT d.ifa) AS customers, list_sort(list(DISTINCT o.ifa)) AS prospects
FROM devices d JOIN devices o ON o.household_id = d.household_id AND o.carrier <> d.carrier
GROUP BY d.household_id, d.carrier
"""
