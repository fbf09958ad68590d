"""DataFrame -> DataFrame analytics, reports and audits."""
