"""Input readers for typed tables, JSON Lines logs, submitted files, results sheets and folders of saved pages."""
