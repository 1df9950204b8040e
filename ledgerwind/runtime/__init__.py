"""What every job needs from its cluster: a session, the shared file system and a fitting number of tasks."""
