-- Group 1 is a plain decimal number between any Unicode white space.
'^[\s\v\x85\pZ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v\x85\pZ]*\z'
