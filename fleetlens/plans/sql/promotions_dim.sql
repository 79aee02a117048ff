-- promotions_dim: a current copy of the staged promotions.
SELECT * FROM stage_promotions
