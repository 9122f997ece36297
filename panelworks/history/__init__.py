"""Jobs over the full snapshot history: revisions, vintages, re-cleaning and summaries."""
