"""The only stage that touches pixels: decoding, segmenting and drawing, one photo at a time inside tasks."""
