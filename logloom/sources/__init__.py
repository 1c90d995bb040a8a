"""Reading staged files and tables; writing tables with staged replaces."""
