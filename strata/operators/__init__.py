"""DataFrame operators: Silver cleaning, Gold models, checks, profiling, anomalies,
scoring, reports, change feeds and governance. All are lazy and side-effect free."""
