"""DuckDB SQL for the incident reports. DuckDB maps case per character, so 'ß' is special-cased."""

_TOKEN_CTES = r"""
tokenised AS (
    SELECT row_number() OVER () AS document,
           regexp_extract_all(lower(reportedoccurrencenarrative), '[\pL\pN_][\pL\pN_'']*') AS runs
    FROM incidents
),
tokens AS MATERIALIZED (
    SELECT document, place, regexp_replace(run, '''s$', '') AS word
    FROM (SELECT document, unnest(runs) AS run, generate_subscripts(runs, 1) AS place
          FROM tokenised)
    WHERE NOT regexp_full_match(word, '\pN+')
)
"""


def _build_term_ctes(tokens_cte: str) -> str:
    """Build the CTEs `termed` (each token's term, null for stop words) and `terms` (term counts)."""
    return f"""
    vocabulary AS (
        SELECT DISTINCT word FROM {tokens_cte}
        WHERE word NOT IN ('elevator', 'elevators')
          AND word NOT IN (SELECT lower(s.word) FROM stop_words s)
    ),
    termed AS (
        SELECT document, place, coalesce(single.word, known.word) AS term
        FROM {tokens_cte} AS token
        LEFT JOIN vocabulary known ON known.word = token.word
        LEFT JOIN vocabulary single ON single.word || 's' = known.word AND known.word NOT LIKE '%ss'
    ),
    terms AS (SELECT term, count(*) AS n FROM termed WHERE term IS NOT NULL GROUP BY 1)
    """


def _build_top_terms_sql(counts_cte: str) -> str:
    return f"""
    SELECT * EXCLUDE (n), (row_number() OVER (ORDER BY n DESC, term))::INT AS term_rank,
           n::BIGINT AS n_occurrences, n / max(n) OVER () AS weight
    FROM {counts_cte}
    WHERE n > 0
    QUALIFY term_rank <= 200
    """


def _log_likelihood_sql(successes: str, trials: str, probability: str) -> str:
    return (
        f"(({successes}) * ln(greatest({probability}, 1e-10))"
        f" + (({trials}) - ({successes})) * ln(greatest(1 - {probability}, 1e-10)))"
    )


_PHRASE_CTES = f"""
pairs AS (
    SELECT first_term, second_term, count(*) AS k
    FROM (SELECT term AS first_term,
                 lead(term) OVER (PARTITION BY document ORDER BY place) AS second_term
          FROM termed)
    GROUP BY 1, 2
),
counted AS (
    SELECT pairs.*, one.n AS a, two.n AS b, (SELECT sum(n) FROM terms) AS total
    FROM pairs JOIN terms one ON one.term = first_term JOIN terms two ON two.term = second_term
),
phrases AS (
    SELECT first_term, second_term, k AS n_pairs,
           2 * ({_log_likelihood_sql("k", "a", "k / a")}
                + {_log_likelihood_sql("b - k", "total - a", "(b - k) / (total - a)")}
                - {_log_likelihood_sql("k", "a", "b / total")}
                - {_log_likelihood_sql("b - k", "total - a", "b / total")}) AS score
    FROM counted
    WHERE total NOT IN (a, b) AND score > 30
)
"""

CLEANED_NARRATIVES_SQL = """
SELECT incidentnumber, elevatingdevicesnumber,
       replace(upper(replace(reportedoccurrencenarrative, 'ß', 'ss')), 'ELEVATOR', '') AS narrative
FROM incidents
"""

DEVICE_NARRATIVES_SQL = """
SELECT elevatingdevicesnumber, count(*) AS n_narratives,
       string_agg(reportedoccurrencenarrative, ' '
                  ORDER BY incidentnumber, reportedoccurrencenarrative) AS narratives
FROM incidents
WHERE elevatingdevicesnumber IS NOT NULL AND reportedoccurrencenarrative IS NOT NULL
GROUP BY 1
"""

INCIDENT_TERMS_SQL = (
    f"WITH {_TOKEN_CTES}, {_build_term_ctes('tokens')} {_build_top_terms_sql('terms')}"
)

INCIDENT_LEMMA_TERMS_SQL = f"""
WITH {_TOKEN_CTES},
base_forms AS (
    SELECT document, place, coalesce(lemma, word) AS word
    FROM tokens LEFT JOIN lemma_forms ON form = tokens.word
),
{_build_term_ctes("base_forms")}
{_build_top_terms_sql("terms")}
"""

INCIDENT_COLLOCATIONS_SQL = (
    f"WITH {_TOKEN_CTES}, {_build_term_ctes('tokens')}, {_PHRASE_CTES} FROM phrases"
)

INCIDENT_CLOUD_WEIGHTS_SQL = f"""
WITH {_TOKEN_CTES}, {_build_term_ctes("tokens")}, {_PHRASE_CTES},
entries AS (
    SELECT first_term || ' ' || second_term AS term, true AS is_phrase, n_pairs AS n FROM phrases
    UNION ALL
    SELECT term, false,
           n - (SELECT coalesce(sum(n_pairs), 0) FROM phrases WHERE first_term = term)
             - (SELECT coalesce(sum(n_pairs), 0) FROM phrases WHERE second_term = term)
    FROM terms
)
{_build_top_terms_sql("entries")}
"""
