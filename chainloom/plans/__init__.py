"""Node request planning: load resume points and the requests needed to reach the chain head."""
