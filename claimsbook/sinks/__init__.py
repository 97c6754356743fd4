"""Writers of the published files and the warehouse tables."""
