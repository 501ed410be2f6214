"""Jobs that combine operators with storage: reports, request batches and table maintenance."""
