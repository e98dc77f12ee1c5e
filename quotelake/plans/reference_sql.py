"""DuckDB SQL stating what the batch jobs return, over views named after the input tables.

These are independent statements of each job's result, used by the test suite to check the
Spark plans. The shared prefix derives typed and bronze quotes the way the bronze job defines them.
"""

# Typed raw records (header filled per fetch, prices and epoch typed) and bronze quotes, as CTEs
# named <prefix>filled, <prefix>secs, <prefix>typed and <prefix>bronze over a source relation.
_TYPED_AND_BRONZE_TEMPLATE = r"""
{p}filled AS (
  SELECT * REPLACE (first_value(code) OVER w AS code, first_value(codein) OVER w AS codein,
                    first_value(name) OVER w AS name)
  FROM {source} WINDOW w AS (PARTITION BY fetch_id ORDER BY pos, record_id)
), {p}secs AS (
  SELECT *, CASE WHEN regexp_full_match(trim(timestamp), '-?[0-9]+(\.[0-9]+)?')
                 THEN TRY_CAST(regexp_extract(trim(timestamp), '^(-?[0-9]+)', 1) AS BIGINT) END AS s0
  FROM {p}filled
), {p}typed AS (
  SELECT record_id, fetch_id, feed_id, pos, landed_at, code, codein, name,
    CASE WHEN regexp_full_match(trim(ask), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(ask) AS DOUBLE) END AS ask,
    CASE WHEN regexp_full_match(trim(bid), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(bid) AS DOUBLE) END AS bid,
    CASE WHEN regexp_full_match(trim(high), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(high) AS DOUBLE) END AS high,
    CASE WHEN regexp_full_match(trim(low), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(low) AS DOUBLE) END AS low,
    CASE WHEN regexp_full_match(trim(pctChange), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(pctChange) AS DOUBLE) END AS pctChange,
    CASE WHEN regexp_full_match(trim(varBid), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(varBid) AS DOUBLE) END AS varBid,
    timestamp,
    to_timestamp(es) AS datetime,
    DATE '1970-01-01' + CAST(floor(es / 86400) AS INTEGER) AS day
  FROM (SELECT *, CASE WHEN s0 BETWEEN -62135596800 AND 253402300799 THEN s0 END AS es FROM {p}secs)
), {p}bronze AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY code, codein, day
                                 ORDER BY datetime DESC NULLS LAST, feed_id, fetch_id, pos, record_id) AS rn
    FROM {p}typed) WHERE rn = 1
)
"""


def _typed_and_bronze(source: str, prefix: str = "") -> str:
    return _TYPED_AND_BRONZE_TEMPLATE.replace("{source}", source).replace("{p}", prefix)


TYPED_AND_BRONZE_CTES = "\nWITH " + _typed_and_bronze("quote_records")

BRONZE_COLS = "record_id, fetch_id, feed_id, pos, code, codein, name, ask, bid, high, low, pctChange, varBid, timestamp, datetime"

BRONZE_QUOTES = TYPED_AND_BRONZE_CTES + f"SELECT {BRONZE_COLS} FROM bronze"

BRONZE_PREVIEW = TYPED_AND_BRONZE_CTES + f"""
SELECT {BRONZE_COLS} FROM bronze ORDER BY datetime DESC NULLS LAST, feed_id, fetch_id, pos, record_id LIMIT 20"""

BRONZE_QUOTES_PER_FEED = TYPED_AND_BRONZE_CTES + f"""
SELECT {BRONZE_COLS} FROM typed
QUALIFY row_number() OVER (PARTITION BY feed_id, code, codein, day
                           ORDER BY datetime DESC NULLS LAST, fetch_id, pos, record_id) = 1"""

NUMBER_ROWS = TYPED_AND_BRONZE_CTES + """
SELECT record_id, code, codein, day,
  CAST(row_number() OVER (PARTITION BY code, codein, day
                          ORDER BY datetime DESC NULLS LAST, feed_id, fetch_id, pos, record_id) AS INTEGER) AS n
FROM typed"""

FILL_FROM_FIRST = TYPED_AND_BRONZE_CTES + "SELECT record_id, fetch_id, pos, code, codein, name FROM filled"

FIRST_VALUES = "SELECT code, codein, name FROM quote_records ORDER BY fetch_id, pos, record_id LIMIT 1"

CAST_NUMERIC = TYPED_AND_BRONZE_CTES + "SELECT record_id, ask, bid, high, low, pctChange, varBid FROM typed"

FORMAT_EPOCH = TYPED_AND_BRONZE_CTES + """
SELECT record_id, strftime(timezone('UTC', datetime), '%Y-%m-%d %H:%M:%S') AS datetime_text FROM typed"""

CALENDAR_DAY = TYPED_AND_BRONZE_CTES + """
SELECT record_id, datetime, CAST(timezone('America/Sao_Paulo', datetime) AS DATE) AS local_day FROM typed"""

PARSE_CREATE_DATE = r"""
SELECT record_id, create_date,
  CASE WHEN regexp_full_match(create_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
       THEN try_strptime(create_date || ' -0300', '%Y-%m-%d %H:%M:%S %z') END AS created
FROM quote_records WHERE create_date IS NOT NULL"""

DAILY_BID_RANGE = TYPED_AND_BRONZE_CTES + """
SELECT code, codein, day, count(DISTINCT datetime) AS n_times,
  first(bid ORDER BY datetime, record_id) AS first_bid,
  first(bid ORDER BY datetime DESC, record_id) AS last_bid,
  max(high) AS max_high, min(low) AS min_low
FROM typed WHERE code IS NOT NULL AND codein IS NOT NULL AND datetime IS NOT NULL
GROUP BY ALL"""

MONTHLY_PAIR_SUMMARY = TYPED_AND_BRONZE_CTES + """
SELECT code, codein, CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS days,
  avg(bid) AS avg_bid, min(low) AS min_low, max(high) AS max_high
FROM bronze WHERE code IS NOT NULL AND codein IS NOT NULL AND day IS NOT NULL GROUP BY ALL"""

SPREAD_STATS = TYPED_AND_BRONZE_CTES + """
SELECT code, codein, count(*) AS n, avg((ask - bid) / bid) AS avg_rel_spread, max((ask - bid) / bid) AS max_rel_spread,
  count(*) FILTER (WHERE ask < bid) AS negative
FROM bronze WHERE code IS NOT NULL AND codein IS NOT NULL AND ask IS NOT NULL AND bid > 0 GROUP BY ALL"""

LATEST_QUOTE_PER_PAIR = TYPED_AND_BRONZE_CTES + """
SELECT code, codein, datetime, bid, ask, feed_id FROM bronze
WHERE code IS NOT NULL AND codein IS NOT NULL AND datetime IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY code, codein ORDER BY datetime DESC) = 1"""

PRICE_SANITY_VIOLATIONS = TYPED_AND_BRONZE_CTES + """
SELECT record_id, code, codein, day, 'low_above_high' AS check_name FROM bronze WHERE low > high
UNION ALL SELECT record_id, code, codein, day, 'bid_above_ask' FROM bronze WHERE bid > ask
UNION ALL SELECT record_id, code, codein, day, 'bid_outside_range' FROM bronze WHERE bid < low OR bid > high
UNION ALL SELECT record_id, code, codein, day, 'nonpositive' FROM bronze WHERE ask <= 0 OR bid <= 0 OR high <= 0 OR low <= 0"""

FIAT_WEEKEND_QUOTES = TYPED_AND_BRONZE_CTES + """
SELECT record_id, code, codein, day, datetime FROM bronze
WHERE code IN (SELECT code FROM currency_codes WHERE kind = 'fiat')
  AND codein IN (SELECT code FROM currency_codes WHERE kind = 'fiat')
  AND dayofweek(day) IN (0, 6)"""

UNKNOWN_CURRENCY_CODES = TYPED_AND_BRONZE_CTES + """
SELECT code_value, count(*) AS rows, min(day) AS first_day, max(day) AS last_day FROM (
  SELECT record_id, code AS code_value, day FROM bronze WHERE code IS NOT NULL
  UNION SELECT record_id, codein, day FROM bronze WHERE codein IS NOT NULL)
WHERE code_value NOT IN (SELECT code FROM currency_codes) GROUP BY code_value"""

CURRENCY_COVERAGE = TYPED_AND_BRONZE_CTES + """
, sides AS (
  SELECT code AS cur, codein AS partner, true AS is_base, day FROM bronze WHERE code IS NOT NULL AND codein IS NOT NULL
  UNION ALL SELECT codein, code, false, day FROM bronze WHERE code IS NOT NULL AND codein IS NOT NULL)
SELECT c.code, c.kind,
  count(DISTINCT s.partner) FILTER (WHERE s.is_base) AS as_base,
  count(DISTINCT s.partner) FILTER (WHERE NOT s.is_base) AS as_quote,
  min(s.day) AS first_day, max(s.day) AS last_day,
  count(DISTINCT s.partner) > 0 AS quoted
FROM currency_codes c LEFT JOIN sides s ON s.cur = c.code GROUP BY c.code, c.kind"""

PCT_CHANGE_CHECK = TYPED_AND_BRONZE_CTES + """
SELECT * FROM (
  SELECT code, codein, day, lag(day) OVER w AS prev_day, bid, lag(bid) OVER w AS prev_bid,
    CASE WHEN lag(bid) OVER w <> 0 THEN (bid - lag(bid) OVER w) / lag(bid) OVER w * 100 END AS computed_pct,
    pctChange,
    abs(CASE WHEN lag(bid) OVER w <> 0 THEN (bid - lag(bid) OVER w) / lag(bid) OVER w * 100 END - pctChange) AS abs_diff
  FROM bronze WHERE code IS NOT NULL AND codein IS NOT NULL AND day IS NOT NULL AND bid IS NOT NULL
  WINDOW w AS (PARTITION BY code, codein ORDER BY day)) WHERE prev_day IS NOT NULL"""

PROVIDER_DISAGREEMENT = TYPED_AND_BRONZE_CTES + """
, per_feed AS (
  SELECT * FROM typed QUALIFY row_number() OVER (PARTITION BY feed_id, code, codein, day
                                                 ORDER BY datetime DESC NULLS LAST, fetch_id, pos, record_id) = 1)
SELECT code, codein, day, count(*) AS n_feeds, min(bid) AS min_bid, max(bid) AS max_bid,
  CASE WHEN min(bid) <> 0 THEN (max(bid) - min(bid)) / min(bid) END AS rel_diff
FROM per_feed WHERE code IS NOT NULL AND codein IS NOT NULL AND day IS NOT NULL AND bid IS NOT NULL
GROUP BY ALL HAVING count(*) >= 2"""

CROSSRATE_TRIANGULATION = TYPED_AND_BRONZE_CTES + """
, e AS (SELECT day, code, codein, bid FROM bronze
        WHERE code IS NOT NULL AND codein IS NOT NULL AND day IS NOT NULL AND bid > 0)
SELECT ab.day, ab.code AS a, ab.codein AS b, bc.codein AS c, ab.bid * bc.bid AS implied, ac.bid AS direct,
  abs(ab.bid * bc.bid - ac.bid) / ac.bid AS rel_error
FROM e ab JOIN e bc ON bc.day = ab.day AND bc.code = ab.codein
JOIN e ac ON ac.day = ab.day AND ac.code = ab.code AND ac.codein = bc.codein
WHERE ab.code <> ab.codein AND ab.codein <> bc.codein AND ab.code <> bc.codein"""

MISSING_QUOTE_DAYS = TYPED_AND_BRONZE_CTES + """
, rows AS (SELECT code, codein, day FROM bronze WHERE code IS NOT NULL AND codein IS NOT NULL AND day IS NOT NULL)
, spans AS (SELECT code, codein, min(day) AS f, max(day) AS l,
              code IN (SELECT code FROM currency_codes WHERE kind = 'fiat')
              AND codein IN (SELECT code FROM currency_codes WHERE kind = 'fiat') AS fiat
            FROM rows GROUP BY code, codein)
SELECT s.code, s.codein, CAST(g.d AS DATE) AS day
FROM spans s, LATERAL generate_series(s.f, s.l, INTERVAL 1 DAY) g(d)
WHERE (NOT s.fiat OR dayofweek(g.d) NOT IN (0, 6))
  AND NOT EXISTS (SELECT 1 FROM rows r WHERE r.code = s.code AND r.codein = s.codein AND r.day = CAST(g.d AS DATE))"""

BID_FORWARD_FILL = TYPED_AND_BRONZE_CTES + """
, rows AS (SELECT code, codein, day, bid FROM bronze WHERE code IS NOT NULL AND codein IS NOT NULL AND day IS NOT NULL)
, spans AS (SELECT code, codein, min(day) AS f, max(day) AS l FROM rows GROUP BY code, codein)
, cal AS (SELECT s.code, s.codein, CAST(g.d AS DATE) AS day FROM spans s, LATERAL generate_series(s.f, s.l, INTERVAL 1 DAY) g(d))
, src AS (
  SELECT c.code, c.codein, c.day,
    (SELECT max(r.day) FROM rows r WHERE r.code = c.code AND r.codein = c.codein AND r.day <= c.day AND r.bid IS NOT NULL) AS source_day
  FROM cal c)
SELECT s.code, s.codein, s.day, r.bid, s.source_day, s.source_day <> s.day AS filled
FROM src s LEFT JOIN rows r ON r.code = s.code AND r.codein = s.codein AND r.day = s.source_day"""

DEDUPLICATE = """
SELECT quote_id, code, codein, day, bid, datetime, updated_at FROM daily_quotes
QUALIFY row_number() OVER (PARTITION BY code, codein, day ORDER BY updated_at DESC, quote_id) = 1"""

LATEST_ROWS = """
SELECT quote_id, code, codein, day, bid, datetime FROM daily_quotes
ORDER BY datetime DESC NULLS LAST, quote_id LIMIT 20"""

DAILY_QUOTES_KEY_CONFLICTS = """
SELECT code, codein, day, count(*) AS rows, count(DISTINCT bid) AS distinct_bids, max(updated_at) AS latest_update,
  list_sort(list(quote_id)) AS quote_ids
FROM daily_quotes GROUP BY ALL HAVING count(*) > 1"""

BRONZE_VS_TARGET_DIFF = TYPED_AND_BRONZE_CTES + """
, n AS (SELECT code, codein, day, bid, datetime FROM bronze WHERE code IS NOT NULL AND codein IS NOT NULL AND day IS NOT NULL)
, t AS (SELECT code, codein, day, bid, datetime FROM daily_quotes
        WHERE code IS NOT NULL AND codein IS NOT NULL AND day IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY code, codein, day ORDER BY updated_at DESC, quote_id) = 1)
SELECT coalesce(n.code, t.code) AS code, coalesce(n.codein, t.codein) AS codein, coalesce(n.day, t.day) AS day,
  CASE WHEN t.code IS NULL THEN 'only_new' WHEN n.code IS NULL THEN 'only_target' ELSE 'changed' END AS status,
  n.bid AS new_bid, t.bid AS target_bid
FROM n FULL JOIN t ON n.code = t.code AND n.codein = t.codein AND n.day = t.day
WHERE t.code IS NULL OR n.code IS NULL OR n.bid IS DISTINCT FROM t.bid OR n.datetime IS DISTINCT FROM t.datetime"""

DAILY_LANDING_VOLUME = """
SELECT CAST(timezone('UTC', landed_at) AS DATE) AS day, count(*) AS records, count(DISTINCT fetch_id) AS fetches,
  count(DISTINCT feed_id) AS feeds,
  count(*) FILTER (WHERE landed_at > first_landed) AS replays
FROM (SELECT *, min(landed_at) OVER (PARTITION BY fetch_id, pos) AS first_landed FROM quote_records) GROUP BY 1"""

CAST_FAILURE_REPORT = r"""
SELECT feed_id, column_name, count(*) AS failures, min(text) AS example, count(DISTINCT text) AS distinct_values
FROM (UNPIVOT (SELECT feed_id, ask, bid, high, low, pctChange, varBid FROM quote_records)
      ON ask, bid, high, low, pctChange, varBid INTO NAME column_name VALUE text)
WHERE text IS NOT NULL AND NOT regexp_full_match(trim(text), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
GROUP BY ALL"""

EPOCH_UNIT_ANOMALIES = r"""
SELECT feed_id, kind, count(*) AS records, min(timestamp) AS example FROM (
  SELECT feed_id, timestamp,
    CASE WHEN timestamp IS NULL THEN 'null'
         WHEN trim(timestamp) = '' THEN 'empty'
         WHEN regexp_full_match(trim(timestamp), '[0-9]+\.[0-9]+') THEN 'fraction'
         WHEN regexp_full_match(trim(timestamp), '[0-9]{13}') THEN 'milliseconds'
         WHEN NOT regexp_full_match(trim(timestamp), '-?[0-9]{1,11}') THEN 'other' END AS kind
  FROM quote_records) WHERE kind IS NOT NULL GROUP BY ALL"""

HEADER_CONFLICTS = """
WITH f AS (SELECT record_id, fetch_id, code, codein, name,
             first_value(code) OVER w AS fc, first_value(codein) OVER w AS fci, first_value(name) OVER w AS fn
           FROM quote_records WINDOW w AS (PARTITION BY fetch_id ORDER BY pos, record_id))
SELECT record_id, fetch_id, 'code' AS field, code AS value, fc AS first_value FROM f WHERE code IS NOT NULL AND code IS DISTINCT FROM fc
UNION ALL SELECT record_id, fetch_id, 'codein', codein, fci FROM f WHERE codein IS NOT NULL AND codein IS DISTINCT FROM fci
UNION ALL SELECT record_id, fetch_id, 'name', name, fn FROM f WHERE name IS NOT NULL AND name IS DISTINCT FROM fn"""

REPLAYED_RECORDS = """
SELECT fetch_id, pos, count(*) AS copies, min(landed_at) AS first_landed, max(landed_at) AS last_landed,
  count(DISTINCT (ask, bid, code, codein, create_date, high, low, name, pctChange, timestamp, varBid)) = 1 AS same_payload
FROM quote_records GROUP BY ALL HAVING count(*) > 1"""

DISTINCT_QUOTES_PER_FEED = """
SELECT feed_id, count(*) AS records, count(DISTINCT fetch_id) AS fetches,
  count(DISTINCT (timestamp, ask, bid, high, low, pctChange, varBid)) AS distinct_quotes,
  1 - count(DISTINCT (timestamp, ask, bid, high, low, pctChange, varBid)) / count(*) AS repeat_share
FROM quote_records GROUP BY ALL"""

LATE_LANDINGS = TYPED_AND_BRONZE_CTES + """
SELECT record_id, feed_id, datetime, landed_at,
  CAST(floor((epoch_us(landed_at) - epoch_us(datetime)) / 1000000) AS BIGINT) AS lateness_seconds
FROM typed WHERE datetime IS NOT NULL AND epoch_us(landed_at) - epoch_us(datetime) > 86400000000"""

BRONZE_REJECTS = TYPED_AND_BRONZE_CTES + """
SELECT t.record_id, t.fetch_id, t.feed_id, list_sort(list_filter([
    CASE WHEN (r.ask IS NOT NULL AND t.ask IS NULL) OR (r.bid IS NOT NULL AND t.bid IS NULL)
           OR (r.high IS NOT NULL AND t.high IS NULL) OR (r.low IS NOT NULL AND t.low IS NULL)
           OR (r.pctChange IS NOT NULL AND t.pctChange IS NULL) OR (r.varBid IS NOT NULL AND t.varBid IS NULL)
         THEN 'bad_price' END,
    CASE WHEN t.datetime IS NULL THEN 'no_datetime' END,
    CASE WHEN t.code IS NULL OR t.codein IS NULL THEN 'no_pair' END], lambda x: x IS NOT NULL)) AS reasons
FROM typed t JOIN quote_records r USING (record_id)
WHERE len(reasons) > 0"""

STALE_FEEDS = TYPED_AND_BRONZE_CTES + """
, last AS (SELECT feed_id, max(datetime) AS last_datetime FROM typed GROUP BY feed_id)
, newest AS (SELECT max(datetime) AS as_of FROM typed)
SELECT f.feed_id, l.last_datetime,
  CAST(floor((epoch(a.as_of) - epoch(l.last_datetime)) / 86400) AS BIGINT) AS days_behind
FROM quote_feeds f LEFT JOIN last l USING (feed_id), newest a
WHERE f.active AND (l.last_datetime IS NULL OR epoch(a.as_of) - epoch(l.last_datetime) > 7 * 86400)"""

PAIR_NORMALIZATION = """
WITH n AS (SELECT feed_id, pair,
  CASE WHEN regexp_full_match(replace(upper(trim(pair)), '/', '-'), '[A-Z]{3}-[A-Z]{3}')
       THEN replace(upper(trim(pair)), '/', '-') END AS norm_pair FROM quote_feeds)
SELECT feed_id, pair, norm_pair, norm_pair[1:3] AS code, norm_pair[5:7] AS codein,
  CASE WHEN norm_pair IS NOT NULL THEN norm_pair[1:3] IN (SELECT code FROM currency_codes)
                                   AND norm_pair[5:7] IN (SELECT code FROM currency_codes) END AS known
FROM n"""

FEED_CATALOG_VALIDATION = """
WITH n AS (SELECT *, CASE WHEN regexp_full_match(replace(upper(trim(pair)), '/', '-'), '[A-Z]{3}-[A-Z]{3}')
                          THEN replace(upper(trim(pair)), '/', '-') END AS norm_pair FROM quote_feeds),
k AS (SELECT *, norm_pair[1:3] IN (SELECT code FROM currency_codes) AND norm_pair[5:7] IN (SELECT code FROM currency_codes) AS known,
             count(*) OVER (PARTITION BY provider, norm_pair) AS same FROM n)
SELECT feed_id, 'pair_invalid' AS problem FROM k WHERE norm_pair IS NULL
UNION ALL SELECT feed_id, 'unknown_code' FROM k WHERE norm_pair IS NOT NULL AND NOT known
UNION ALL SELECT feed_id, 'url_missing' FROM k WHERE url IS NULL
UNION ALL SELECT feed_id, 'url_mismatch' FROM k WHERE url IS NOT NULL AND url IS DISTINCT FROM 'https://' || provider || '/json/daily/' || norm_pair
UNION ALL SELECT feed_id, 'num_days_invalid' FROM k WHERE num_days IS NULL OR num_days < 1
UNION ALL SELECT feed_id, 'duplicate_definition' FROM k WHERE norm_pair IS NOT NULL AND same > 1"""

# Outcome of each distinct response, shared by the response reports.
RESPONSE_OUTCOMES_CTE = """
WITH d AS (SELECT DISTINCT ON (response_id) *, CASE WHEN json_valid(body) THEN body END AS js
           FROM feed_responses ORDER BY response_id),
a AS (SELECT *, CASE WHEN json_type(js) = 'ARRAY' THEN js END AS arr FROM d),
o AS (SELECT *,
  CASE WHEN status IS NULL THEN 'timeout' WHEN status <> 200 THEN 'http_error'
       WHEN js IS NULL THEN 'unparsable'
       WHEN arr IS NULL THEN 'not_array'
       WHEN json_array_length(arr) = 0 THEN 'empty' ELSE 'ok' END AS outcome
  FROM a),
oc AS (SELECT *, CASE WHEN outcome = 'ok' THEN
         coalesce((SELECT count(*) FROM unnest(CAST(json_extract(arr, '$[*]') AS JSON[])) AS t(e) WHERE json_type(t.e) = 'OBJECT'), 0)
       ELSE 0 END AS n_records FROM o)
"""

RESPONSE_VALIDATION = RESPONSE_OUTCOMES_CTE + """
SELECT oc.response_id, feed_id, status, outcome, n_records, c.copies
FROM oc JOIN (SELECT response_id, count(*) AS copies FROM feed_responses GROUP BY 1) c USING (response_id)"""

OVERSIZED_RESPONSES = RESPONSE_OUTCOMES_CTE + """
SELECT response_id, feed_id, num_days, n_records FROM oc WHERE outcome = 'ok' AND n_records > num_days"""

FEED_FETCH_SUMMARY = RESPONSE_OUTCOMES_CTE + """
SELECT f.feed_id, count(oc.response_id) AS responses,
  count(*) FILTER (WHERE outcome IN ('ok', 'empty')) AS ok,
  count(*) FILTER (WHERE oc.response_id IS NOT NULL AND outcome NOT IN ('ok', 'empty')) AS failed,
  coalesce(sum(n_records), 0) AS records,
  max(received_at) FILTER (WHERE outcome IN ('ok', 'empty')) AS last_ok_at
FROM quote_feeds f LEFT JOIN oc USING (feed_id) GROUP BY f.feed_id"""

PROVIDER_DAILY_SUCCESS = RESPONSE_OUTCOMES_CTE + """
SELECT provider, CAST(timezone('UTC', requested_at) AS DATE) AS day, count(*) AS requests,
  count(*) FILTER (WHERE outcome IN ('ok', 'empty')) AS succeeded,
  count(*) FILTER (WHERE outcome IN ('ok', 'empty')) / count(*) AS rate
FROM oc JOIN quote_feeds USING (feed_id) GROUP BY ALL"""

DROP_LANDING_COLUMNS = "SELECT * EXCLUDE (create_date, landed_at) FROM quote_records"

DERIVE_TYPED_BID = TYPED_AND_BRONZE_CTES + "SELECT record_id, fetch_id, pos, bid, 'bronze' AS layer FROM typed"

HEADER_RECORDS = "SELECT * FROM quote_records WHERE pos = 0"

BRONZE_NEWEST_FIRST = TYPED_AND_BRONZE_CTES + """
SELECT record_id, feed_id, fetch_id, pos, datetime FROM bronze
ORDER BY datetime DESC NULLS LAST, feed_id, fetch_id, pos, record_id"""

BRONZE_LOCAL_DAY = TYPED_AND_BRONZE_CTES + f"""
SELECT {BRONZE_COLS}, local_day FROM (
  SELECT *, CAST(timezone('America/Sao_Paulo', datetime) AS DATE) AS local_day FROM typed)
QUALIFY row_number() OVER (PARTITION BY code, codein, local_day
                           ORDER BY datetime DESC NULLS LAST, feed_id, fetch_id, pos, record_id) = 1"""

FEED_REQUESTS = """
WITH n AS (SELECT *, CASE WHEN regexp_full_match(replace(upper(trim(pair)), '/', '-'), '[A-Z]{3}-[A-Z]{3}')
                          THEN replace(upper(trim(pair)), '/', '-') END AS norm_pair FROM quote_feeds),
bad AS (SELECT feed_id FROM n
        WHERE norm_pair IS NULL
           OR NOT (norm_pair[1:3] IN (SELECT code FROM currency_codes) AND norm_pair[5:7] IN (SELECT code FROM currency_codes))
           OR url IS NULL OR url IS DISTINCT FROM 'https://' || provider || '/json/daily/' || norm_pair
           OR num_days IS NULL OR num_days < 1)
SELECT feed_id, provider, pair, url, num_days, active, created_at FROM n
WHERE active AND feed_id NOT IN (SELECT feed_id FROM bad)
QUALIFY row_number() OVER (PARTITION BY provider, norm_pair ORDER BY feed_id) = 1"""

PAIR_INVENTORY = TYPED_AND_BRONZE_CTES + """
, per_feed AS (
  SELECT * FROM typed QUALIFY row_number() OVER (PARTITION BY feed_id, code, codein, day
                                                 ORDER BY datetime DESC NULLS LAST, fetch_id, pos, record_id) = 1)
, f AS (SELECT code, codein, count(DISTINCT feed_id) AS feeds FROM per_feed
        WHERE code IS NOT NULL AND codein IS NOT NULL GROUP BY ALL)
SELECT b.code, b.codein, min(b.day) AS first_day, max(b.day) AS last_day, count(b.day) AS days_quoted,
  coalesce(any_value(f.feeds), 0) AS feeds,
  arg_max(b.bid, b.datetime) FILTER (WHERE b.bid IS NOT NULL AND b.datetime IS NOT NULL) AS latest_bid
FROM bronze b LEFT JOIN f ON f.code = b.code AND f.codein = b.codein
WHERE b.code IS NOT NULL AND b.codein IS NOT NULL GROUP BY b.code, b.codein"""


# Bronze over records landed up to 20 days before the newest landing, against bronze over all.
PAIR_DAY_REVISIONS = (
    TYPED_AND_BRONZE_CTES
    + ", "
    + _typed_and_bronze(
        "(SELECT * FROM quote_records WHERE epoch_us(landed_at) <= "
        "(SELECT max(epoch_us(landed_at)) - 1728000000000 FROM quote_records))",
        "early_",
    )
    + """
SELECT coalesce(o.code, n.code) AS code, coalesce(o.codein, n.codein) AS codein, coalesce(o.day, n.day) AS day,
  CASE WHEN o.record_id IS NULL THEN 'added' WHEN n.record_id IS NULL THEN 'removed' ELSE 'revised' END AS status,
  o.record_id AS old_record_id, n.record_id AS new_record_id, o.bid AS old_bid, n.bid AS new_bid
FROM (SELECT * FROM early_bronze WHERE code IS NOT NULL AND codein IS NOT NULL AND day IS NOT NULL) o
FULL JOIN (SELECT * FROM bronze WHERE code IS NOT NULL AND codein IS NOT NULL AND day IS NOT NULL) n
  ON o.code = n.code AND o.codein = n.codein AND o.day = n.day
WHERE o.record_id IS DISTINCT FROM n.record_id"""
)

BRONZE_QUOTE_HISTORY = TYPED_AND_BRONZE_CTES + """, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY code, codein, day
                               ORDER BY datetime DESC NULLS LAST, feed_id, fetch_id, pos, record_id) AS place
  FROM typed
), winners AS (
  SELECT * FROM ranked
  QUALIFY place = min(place) OVER (PARTITION BY code, codein, day ORDER BY landed_at RANGE UNBOUNDED PRECEDING)
)
SELECT record_id, feed_id, code, codein, day, datetime, ask, bid, landed_at AS valid_from,
  lead(landed_at) OVER (PARTITION BY code, codein, day ORDER BY landed_at) AS valid_to
FROM winners"""

ROLLING_BID_STATS = TYPED_AND_BRONZE_CTES + """, changes AS (
  SELECT code, codein, day, bid, ln(bid / lag(bid) OVER (PARTITION BY code, codein ORDER BY day)) AS change
  FROM bronze WHERE code IS NOT NULL AND codein IS NOT NULL AND day IS NOT NULL AND bid > 0
)
SELECT a.code, a.codein, a.day, any_value(a.bid) AS bid, any_value(a.change) AS change,
  avg(b.bid) FILTER (b.day > a.day - 7) AS avg_7, avg(b.bid) AS avg_30, stddev_samp(b.change) AS volatility_30
FROM changes a JOIN changes b ON a.code = b.code AND a.codein = b.codein AND b.day BETWEEN a.day - 29 AND a.day
GROUP BY a.code, a.codein, a.day"""

SILVER_QUOTES = TYPED_AND_BRONZE_CTES + """, clean AS (
  SELECT * REPLACE (translate(trim(code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS code,
                    translate(trim(codein, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS codein)
  FROM typed
)
SELECT r.code, r.codein, day, b.name AS base_name, q.name AS quote_name, datetime, ask, bid, high, low, feed_id, record_id
FROM clean r JOIN currency_codes b ON r.code = b.code JOIN currency_codes q ON r.codein = q.code
WHERE datetime IS NOT NULL AND bid > 0
QUALIFY row_number() OVER (PARTITION BY r.code, r.codein, day ORDER BY datetime DESC, feed_id, fetch_id, pos, record_id) = 1"""
