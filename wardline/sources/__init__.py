"""Raw feeds (batch and streaming reads) and the tables jobs write."""
