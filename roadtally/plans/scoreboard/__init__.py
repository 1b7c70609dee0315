"""Reports on the stored scores and habits."""
