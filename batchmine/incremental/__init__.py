"""Jobs that update stored tables incrementally, one batch at a time.

Each batch is committed atomically and idempotently, so an interrupted job can be resumed by
rerunning it.
"""
