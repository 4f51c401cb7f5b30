"""DuckDB SQL for the embedding reports."""

from hoistway.plans.features_sql import DEVICE_FEATURES_SQL

DEVICE_EMBEDDINGS_SQL = rf"""
WITH training_table AS ({DEVICE_FEATURES_SQL}),
known AS (
    SELECT elevatingdevicesnumber, token_vector
    FROM (SELECT elevatingdevicesnumber,
                 unnest(regexp_extract_all(lower(directivewithinformation), '[\pL\pN]+')[1:128])
                     AS token
          FROM training_table)
    JOIN encoder_tokens USING (token)
),
means AS (
    SELECT elevatingdevicesnumber, dimension, count(*) AS n_tokens,
           avg(CASE WHEN isfinite(entry) THEN entry ELSE 0 END) AS mean
    FROM (SELECT elevatingdevicesnumber, unnest(range(384)) AS dimension,
                 unnest(token_vector[1:384]) AS entry
          FROM known)
    GROUP BY 1, 2
),
pooled AS (
    SELECT elevatingdevicesnumber, n_tokens, list(mean ORDER BY dimension) AS embedding
    FROM means
    GROUP BY 1, 2
)
SELECT elevatingdevicesnumber, label, directivewithinformation, coalesce(n_tokens, 0) AS n_tokens,
       coalesce(embedding, repeat([0::DOUBLE], 384))::FLOAT[] AS embedding
FROM training_table LEFT JOIN pooled USING (elevatingdevicesnumber)
"""

TRAINING_BATCHES_SQL = f"""
SELECT elevatingdevicesnumber, place // 16 AS batch_no, (place % 16)::INT AS slot_no, label,
       directivewithinformation
FROM (SELECT *, row_number() OVER (ORDER BY elevatingdevicesnumber) - 1 AS place,
             count(*) OVER () AS total
      FROM ({DEVICE_FEATURES_SQL}))
WHERE place < total - ceil(total / 4)
"""

BATCH_TRIPLET_LOSS_SQL = f"""
WITH members AS MATERIALIZED (
    SELECT batch_no, slot_no, batches.label, embedding::DOUBLE[] AS vector
    FROM ({TRAINING_BATCHES_SQL}) AS batches
    JOIN ({DEVICE_EMBEDDINGS_SQL}) USING (elevatingdevicesnumber)
),
distances AS MATERIALIZED (
    SELECT batch_no, one.slot_no AS anchor, one.label = two.label AS alike,
           list_distance(one.vector, two.vector) AS distance
    FROM members one JOIN members two USING (batch_no)
    WHERE one.slot_no <> two.slot_no
),
triplets AS (
    SELECT batch_no, positive.distance - negative.distance + 5 AS shortfall
    FROM distances positive JOIN distances negative USING (batch_no, anchor)
    WHERE positive.alike AND NOT negative.alike
)
SELECT batch_no, n_devices, count(shortfall) AS n_triplets,
       count(*) FILTER (shortfall > 1e-16) AS n_active,
       coalesce(avg(shortfall) FILTER (shortfall > 1e-16), 0) AS loss
FROM (SELECT batch_no, count(*) AS n_devices FROM members GROUP BY 1)
LEFT JOIN triplets USING (batch_no)
GROUP BY 1, 2
"""

OUTCOME_TEXT_CENTROIDS_SQL = f"""
WITH entries AS (
    SELECT label, n_tokens, unnest(embedding) AS entry, generate_subscripts(embedding, 1) AS place
    FROM ({DEVICE_EMBEDDINGS_SQL})
), means AS (
    SELECT label, place, count(*) FILTER (n_tokens > 0) AS n_devices,
           coalesce(avg(entry) FILTER (n_tokens > 0), 0)::FLOAT AS mean
    FROM entries GROUP BY ALL
)
SELECT label, n_devices, list(mean ORDER BY place) AS embedding FROM means GROUP BY ALL
"""
