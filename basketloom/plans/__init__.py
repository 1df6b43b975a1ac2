"""End-to-end batch jobs. Each can be safely interrupted and rerun."""
