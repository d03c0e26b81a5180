"""Multi-step jobs: the chunked fit, model updates and the file-to-file entry points."""
