"""Composed jobs: building the deals table from raw inputs, refreshing the
shipped results and dashboards, exports, and incremental refreshes."""
