"""Table readers, the LIBSVM text source and the versioned table store."""
