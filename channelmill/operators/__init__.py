"""DataFrame transformations that build the channel report from events, pages and report rows."""
