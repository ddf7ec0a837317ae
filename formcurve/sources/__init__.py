"""I/O for input directories, landing zones, warehouse tables, databases and exports."""
