"""Token dashboard panels and their atomic publication."""
