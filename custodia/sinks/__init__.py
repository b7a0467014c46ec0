"""Writers: raw snapshots, processed datasets, JSON landings, manifests and
the audit log."""
