"""Table contracts, typed extract readers, CSV reports and the case store."""
