"""End-to-end jobs composed from the operators: the nightly candidate run, ranking,
publishing, maintenance of the history and monitoring reports."""
