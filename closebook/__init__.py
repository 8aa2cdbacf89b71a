"""closebook: the month-end close of an insurer as Spark DataFrame jobs.

Jobs live in `closebook.jobs` (one function of a session and an input folder
each); their DataFrame logic lives in `closebook.plans`.
"""
