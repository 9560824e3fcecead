"""DataFrame operators that transform raw rides into the panel, its fitted statistics and its features."""
