from scorelane.cli import main

main()
