SELECT * EXCLUDE (kind) FROM {{purchase_pairs_outer}} WHERE kind = 'pair'
