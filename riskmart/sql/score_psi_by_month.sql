WITH
-- @include _psi
SELECT * FROM score_psi
