"""Sale price analytics: summaries, trends, comparables and repeat sales."""
