SELECT * FROM {{union_batches}}
