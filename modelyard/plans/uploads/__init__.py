"""Jobs that inspect, clean, ingest and score uploaded CSV files of tumour samples."""
