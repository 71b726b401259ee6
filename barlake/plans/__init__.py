"""The daily jobs, backfills, reruns and their bookkeeping."""
