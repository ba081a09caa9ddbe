"""Reports on the warehouse tables, grouped by audience."""
