SELECT * FROM prep_rma_ops
