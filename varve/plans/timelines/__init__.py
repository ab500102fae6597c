"""Jobs for temporal joins and for tracking history at other grains or under other keys."""
