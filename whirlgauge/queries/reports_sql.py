"""The reports on the training log, stated a second time in DuckDB SQL. The tests compare the two."""

BEST_EPOCHS = """
WITH epochs AS (
    SELECT run_id, hidden_layers, epoch_no, min(val_loss) FILTER (isfinite(val_loss)) AS loss
    FROM training_log GROUP BY ALL
),
running AS (
    SELECT *, min(loss) OVER (PARTITION BY run_id, hidden_layers ORDER BY epoch_no) AS best_so_far FROM epochs
)
SELECT run_id, hidden_layers, first(epoch_no ORDER BY loss, epoch_no) FILTER (loss IS NOT NULL) AS best_epoch,
       min(loss) AS best_loss, count(*) AS n_epochs, count(DISTINCT best_so_far) AS n_saves
FROM running GROUP BY run_id, hidden_layers
"""

DEPTH_RANKING = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY best_loss, hidden_layers) AS place
    FROM ({BEST_EPOCHS}) WHERE best_loss IS NOT NULL
)
SELECT hidden_layers, count(*) AS n_runs, avg(best_loss) AS mean_best_loss, avg(best_epoch) AS mean_best_epoch,
       count(*) FILTER (place = 1) AS n_wins
FROM ranked GROUP BY hidden_layers
"""
