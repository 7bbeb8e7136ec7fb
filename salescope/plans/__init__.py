"""The analyses: rankings, pricing and time patterns, best periods, outliers,
features and encodings, feed ingest and threshold alerts."""
