"""End-to-end jobs that write: imports, deploys, rollbacks, snapshots."""
