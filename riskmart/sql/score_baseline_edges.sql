WITH
-- @include _psi
,
numbered AS (
  SELECT model_name, unnest(range(0, len(e))) AS edge_index, e FROM psi_edges
)
SELECT n.model_name, CAST(n.edge_index AS INTEGER) AS edge_index, n.e[n.edge_index + 1] AS edge,
       CASE WHEN n.edge_index = len(n.e) - 1 THEN 0 ELSE coalesce(b.r, 0) END AS baseline_count
FROM numbered n LEFT JOIN psi_base_bins b ON b.model_name = n.model_name AND b.bin = n.edge_index
