"""Data sources and sinks: JSON feeds, warehouse tables and temporary storage."""
