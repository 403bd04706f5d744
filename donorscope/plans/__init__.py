"""The donor jobs: reconcile, score, segment, report, audit and analyze."""
