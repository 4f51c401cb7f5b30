"""DuckDB SQL for the baseline prediction scores."""

from hoistway.plans.model_inputs_sql import SPLIT_CTES

BASELINE_PREDICTION_SCORES_SQL = f"""
WITH {SPLIT_CTES},
majority AS (
    SELECT current_outcome FROM split WHERE split_name = 'train'
    GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
),
habits AS (
    SELECT elevatingdevicesnumber, first(category ORDER BY n DESC, category) AS habit
    FROM sparse
    WHERE is_outcome
    GROUP BY 1
),
guesses AS (
    SELECT unnest(['majority', 'habit']) AS rule_name, current_outcome,
           unnest([coalesce((FROM majority), 'Other'), coalesce(habit, 'Other')]) AS guess
    FROM split LEFT JOIN habits USING (elevatingdevicesnumber)
    WHERE split_name = 'test'
),
precisions AS (
    SELECT rule_name, guess AS outcome, avg((guess = current_outcome)::INT) AS share
    FROM guesses
    GROUP BY 1, 2
)
SELECT rules.rule_name, count(guess) AS n_test,
       count(*) FILTER (guess = current_outcome) AS n_correct,
       avg((guess = current_outcome)::INT) AS accuracy,
       avg(coalesce(share, 0)) FILTER (guess IS NOT NULL) AS weighted_precision
FROM (VALUES ('majority'), ('habit')) AS rules(rule_name)
LEFT JOIN guesses USING (rule_name)
LEFT JOIN precisions ON precisions.rule_name = rules.rule_name AND outcome = current_outcome
GROUP BY 1
"""
