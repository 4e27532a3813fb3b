"""What jobs need from the cluster: a session, shared storage and a way to run side by side."""
