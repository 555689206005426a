WITH
-- @include _ledger
,
-- @include _scores
,
-- @include _auc
SELECT * FROM by_month
