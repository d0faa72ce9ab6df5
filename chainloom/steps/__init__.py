"""Individual load and report steps, exposed as jobs so that their output can be inspected."""
