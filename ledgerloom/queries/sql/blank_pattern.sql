-- Nothing but Unicode white space.
'^[\s\v\x85\pZ]*\z'
