"""The lake's batch jobs: Bronze loads, master, Silver, Gold and the warehouse tables."""
