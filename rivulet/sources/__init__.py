"""Sources and sinks: typed log readers, JSON decoding, keyed writers."""
