"""DuckDB reference SQL for the queries in :mod:`postsieve.plans.clusters` that need no training."""

from postsieve.plans.common_sql import (
    BODIES,
    VECTORS,
    cluster_assignment_ctes,
    embedding_ctes,
    labelled_records_cte,
)

ASSIGN_CLUSTERS_STREAM = f"""
WITH {labelled_records_cte("test_lines")}, {embedding_ctes(128)}, {cluster_assignment_ctes(128)}
SELECT line_id, pos, x1, x2, label AS y_true, cluster AS y_pred FROM assigned
"""

CLUSTER_PLOT_TABLE = f"""
WITH {BODIES}, {embedding_ctes(128)}, {cluster_assignment_ctes(128)}
SELECT mail_id, x1, x2, label AS y_true, cluster AS y_pred FROM assigned
"""

ASSIGN_NEAREST_CENTRE = f"""
WITH {VECTORS}, {cluster_assignment_ctes(32)}
SELECT row_id, cluster, dist2 FROM assigned
"""

CLUSTER_SCORE_BY_BATCH = f"""
WITH {VECTORS}, {cluster_assignment_ctes(32)}
SELECT batch_no, count(*) AS n, -sum(dist2) AS score, -avg(dist2) AS mean_score
FROM assigned GROUP BY batch_no
"""

CLUSTER_LABEL_TABLE = f"""
WITH {VECTORS}, {cluster_assignment_ctes(32)}
SELECT cluster, count(*) FILTER (label = 0) AS ham, count(*) FILTER (label = 1) AS spam,
    count(row_id) - ham - spam AS unlabelled,
    CASE WHEN spam > ham THEN 'spam' ELSE 'ham' END AS majority,
    coalesce(greatest(ham, spam) / nullif(ham + spam, 0), 0) AS purity
FROM (VALUES (0), (1)) AS clusters (cluster) LEFT JOIN assigned USING (cluster)
GROUP BY cluster
"""

CLUSTER_DENSITY_GRID = f"""
WITH {VECTORS}, {cluster_assignment_ctes(32)}
SELECT floor(10 * x1)::BIGINT AS cell_1, floor(10 * x2)::BIGINT AS cell_2, cluster, count(*) AS n,
    count(*) FILTER (label = 0) AS ham, count(*) FILTER (label = 1) AS spam
FROM assigned GROUP BY cell_1, cell_2, cluster
"""
