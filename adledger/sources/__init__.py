"""Sources and sinks: input tables, paginated APIs, the raw archive, warehouse tables and exports."""
