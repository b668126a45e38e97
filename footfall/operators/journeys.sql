-- Journeys stated in DuckDB SQL over the raw `detections` table: a second, independent
-- statement of cleaning and stitching used to check the Spark jobs.
--
-- Cleaning: parse, drop incomplete rows, keep the first row (smallest seq) per event_id.
-- Matching walks each bucket in (timestamp, seq) order with a recursive CTE that carries the
-- bucket's open journeys as a list in opening order. Buckets are first cut where a silence
-- exceeds the widest window (1200 s), since no match crosses such a gap; each piece is walked
-- separately, one event per step. Parameters: linger $linger_us microseconds (600 s unless set),
-- exit 1200 s, stale 1800 s, sweep every 500 events; confidence is low above $low_gap_s s.
--
-- This file is a WITH prefix. It defines clean, events, assignments, visits, journeys and
-- weekly_events; a query appends its own SELECT.
WITH RECURSIVE
clean AS (
  SELECT event_id, store_id, ts AS timestamp, zone_id, event_type, duration_s, gender, age_range, seq
  FROM (SELECT *, TRY_CAST(timestamp AS TIMESTAMPTZ) AS ts FROM detections)
  WHERE event_id IS NOT NULL AND ts IS NOT NULL AND zone_id IS NOT NULL AND event_type IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq) = 1
),
events AS (
  SELECT *, epoch_us(timestamp) AS ts_us,
         CASE WHEN event_type = 'entry' THEN 0 WHEN event_type = 'exit' THEN 1 ELSE 2 END AS kind
  FROM clean
),
cut AS (
  SELECT *,
         CASE WHEN lag(ts_us) OVER b IS NULL OR ts_us - lag(ts_us) OVER b > 1200000000 THEN 1 ELSE 0 END AS starts
  FROM events
  WINDOW b AS (PARTITION BY store_id, gender, age_range ORDER BY ts_us, seq)
),
pieces AS (
  SELECT *, sum(starts) OVER (PARTITION BY store_id, gender, age_range ORDER BY ts_us, seq
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS piece
  FROM cut
),
steps AS (
  SELECT event_id, ts_us, kind,
         dense_rank() OVER (ORDER BY store_id, gender, age_range, piece) AS piece_id,
         row_number() OVER (PARTITION BY store_id, gender, age_range, piece ORDER BY ts_us, seq) AS i
  FROM pieces
),
walk(piece_id, i, open_journeys, event_id, journey_key, gap_s, candidates) AS (
  SELECT piece_id, i,
         CASE WHEN kind = 0 THEN [{'k': event_id, 't': ts_us}] ELSE [] END,
         event_id,
         CASE WHEN kind = 0 THEN event_id END,
         CASE WHEN kind = 0 THEN 0.0::DOUBLE END,
         0::BIGINT
  FROM steps WHERE i = 1
  UNION ALL
  SELECT piece_id, i,
         CASE
           WHEN kind = 0 THEN list_append(alive, {'k': event_id, 't': ts_us})
           WHEN winner IS NULL THEN alive
           WHEN kind = 1 THEN list_filter(alive, lambda j: j.k <> winner)
           ELSE list_transform(alive, lambda j: CASE WHEN j.k = winner THEN {'k': j.k, 't': ts_us} ELSE j END)
         END,
         event_id,
         CASE WHEN kind = 0 THEN event_id ELSE winner END,
         CASE WHEN kind = 0 THEN 0.0::DOUBLE WHEN winner IS NOT NULL THEN (ts_us - best_t) / 1e6 END,
         CASE WHEN kind = 0 THEN 0 ELSE len(cands) END::BIGINT
  FROM (
    SELECT *, list_filter(cands, lambda j: j.t = best_t)[1].k AS winner
    FROM (
      SELECT *, list_max(list_transform(cands, lambda j: j.t)) AS best_t
      FROM (
        SELECT s.piece_id, s.i, s.event_id, s.ts_us, s.kind,
               list_filter(w.open_journeys, lambda j: s.ts_us - j.t <= 1200000000) AS alive,
               list_filter(w.open_journeys,
                           lambda j: s.ts_us - j.t <= CASE WHEN s.kind = 1 THEN 1200000000 ELSE $linger_us END) AS cands
        FROM walk w JOIN steps s ON s.piece_id = w.piece_id AND s.i = w.i + 1
      )
    )
  )
),
assignments AS (
  SELECT e.*, w.journey_key, w.gap_s, w.candidates
  FROM events e JOIN walk w USING (event_id)
),
accepted AS (
  SELECT *,
         CASE WHEN lag(zone_id) OVER j IS NULL OR zone_id <> lag(zone_id) OVER j THEN 1 ELSE 0 END AS new_visit
  FROM assignments
  WHERE journey_key IS NOT NULL
  WINDOW j AS (PARTITION BY journey_key ORDER BY ts_us, seq)
),
numbered_visits AS (
  SELECT *, sum(new_visit) OVER (PARTITION BY journey_key ORDER BY ts_us, seq
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit_no
  FROM accepted
),
visit_runs AS (
  SELECT store_id, journey_key, visit_no, any_value(zone_id) AS zone_id, min(ts_us) AS enter_us,
         count(*) FILTER (WHERE event_type = 'linger' AND new_visit = 0) AS linger_events
  FROM numbered_visits GROUP BY store_id, journey_key, visit_no
),
journey_ends AS (
  SELECT journey_key, max(ts_us) AS last_us FROM accepted GROUP BY journey_key
),
visits AS (
  SELECT v.store_id, v.journey_key, v.visit_no::BIGINT AS visit_no, v.zone_id,
         make_timestamp(v.enter_us)::TIMESTAMPTZ AS enter_ts,
         make_timestamp(coalesce(lead(v.enter_us) OVER (PARTITION BY v.journey_key ORDER BY v.visit_no), e.last_us))::TIMESTAMPTZ AS exit_ts,
         (coalesce(lead(v.enter_us) OVER (PARTITION BY v.journey_key ORDER BY v.visit_no), e.last_us) - v.enter_us) / 1e6 AS dwell_s,
         v.linger_events::BIGINT AS linger_events
  FROM visit_runs v JOIN journey_ends e USING (journey_key)
),
sweeps AS (
  SELECT store_id, ts_us AS sweep_us
  FROM (SELECT store_id, ts_us,
               row_number() OVER (PARTITION BY store_id ORDER BY ts_us, seq) - 1 AS idx,
               count(*) OVER (PARTITION BY store_id) AS n
        FROM events)
  WHERE idx = ((n - 1) // 500) * 500
),
entry_ranks AS (
  SELECT event_id, store_id, row_number() OVER (ORDER BY ts_us, seq) AS rank
  FROM events WHERE event_type = 'entry'
),
journey_rows AS (
  SELECT journey_key, any_value(store_id) AS store_id, any_value(gender) AS gender, any_value(age_range) AS age_range,
         min(ts_us) AS entry_us, max(ts_us) AS last_us, count(*) AS num_events, sum(new_visit) AS num_zone_visits,
         max(gap_s) AS max_gap_s, bool_or(kind <> 0 AND candidates >= 2) AS congested,
         bool_or(event_type = 'exit') AS has_exit,
         string_agg(CASE WHEN new_visit = 1 THEN zone_id END, '>' ORDER BY ts_us, seq) AS zone_sequence
  FROM accepted GROUP BY journey_key
),
journeys AS (
  SELECT j.store_id, printf('J%06d', r.rank) AS journey_id, j.gender, j.age_range,
         make_timestamp(j.entry_us)::TIMESTAMPTZ AS entry_ts, make_timestamp(j.last_us)::TIMESTAMPTZ AS exit_ts,
         (j.last_us - j.entry_us) / 1e6 AS duration_s_total, j.zone_sequence,
         j.num_events::BIGINT AS num_events, j.num_zone_visits::BIGINT AS num_zone_visits,
         j.has_exit AS completed,
         CASE WHEN j.has_exit THEN 'exit' WHEN s.sweep_us - j.last_us > 1800000000 THEN 'stale' ELSE 'end_of_data' END
           AS close_reason,
         CASE WHEN j.max_gap_s > $low_gap_s THEN 'low' WHEN j.congested OR j.max_gap_s >= 300 THEN 'medium' ELSE 'high' END
           AS stitch_confidence,
         j.max_gap_s, j.journey_key, j.congested, j.last_us,
         CAST(date_trunc('week', make_timestamp(j.entry_us)) AS DATE) AS week_start
  FROM journey_rows j JOIN entry_ranks r ON r.event_id = j.journey_key JOIN sweeps s ON s.store_id = j.store_id
),
weekly_events AS (
  SELECT *, CAST(date_trunc('week', make_timestamp(ts_us)) AS DATE) AS week_start FROM events
)
