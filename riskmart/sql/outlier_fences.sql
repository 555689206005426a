WITH
-- @include _financials
SELECT c AS column_name, q1, q3, fence AS upper_fence, non_null,
       (SELECT count(*) FROM fence_vals v WHERE v.c = f.c AND v.v > f.fence) AS above_fence
FROM fences f
